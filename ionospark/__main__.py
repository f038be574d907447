"""Command line: run the archive and product pipelines.

    python -m ionospark ingest  --archive file:///data/raw/ --level0 /data/lvl0 [--overwrite]
    python -m ionospark product --level0 /data/lvl0 --level lvl3 --output /data/lvl3
    python -m ionospark validate --level0 /data/lvl0 --ismr /data/ismr --stations /data/stations.parquet

Under spark-submit the cluster's session is used; otherwise a local one is built.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators import stations as ST
from .operators import validation as V
from .plans import ingest as I
from .plans import products as P
from .session import build_session, prepare_session
from .sources.textlogs import read_ismr, read_lines


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return prepare_session(active) if active is not None else build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ionospark")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="decode raw logs into the level 0 table")
    ing.add_argument("--archive", required=True, help="archive folder URI (recursive)")
    ing.add_argument("--level0", required=True)
    ing.add_argument("--overwrite", action="store_true")
    prod = sub.add_parser("product", help="level 0 to the one-second or one-minute product")
    prod.add_argument("--level0", required=True)
    prod.add_argument("--level", choices=P.LEVELS, default="lvl3")
    prod.add_argument("--output", required=True)
    val = sub.add_parser("validate", help="sigma-phi against ISMR files, per station")
    val.add_argument("--level0", required=True)
    val.add_argument("--ismr", required=True, help="folder of ISMR text files")
    val.add_argument("--stations", required=True, help="Parquet station table")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "ingest":
        status = I.ingest_archive(spark, args.archive, args.level0, overwrite=args.overwrite)
        status.groupBy("status").count().show()
    elif args.command == "product":
        P.process(spark.read.parquet(args.level0), args.level, args.output)
    else:
        obs = spark.read.parquet(args.level0)
        l3 = P.level3(obs)
        near = ST.nearest_station(ST.file_position(obs), spark.read.parquet(args.stations)).select(
            "recording", F.col("code").alias("station"))
        ismr = read_ismr(read_lines(spark, args.ismr))
        pairs = V.join_reference(l3.join(near.filter(F.col("station").isNotNull()), "recording"), ismr)
        pairs = V.quality_filter(pairs).filter(F.col("sigma_phi_1").isNotNull() & F.col("sigma_phi_1_ismr").isNotNull())
        V.agreement(pairs, "sigma_phi_1", "sigma_phi_1_ismr", keys=("station",)).show()


if __name__ == "__main__":
    main()
