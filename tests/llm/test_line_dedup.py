"""Line runs that repeat: guaranteed finds, and nothing lost."""

import random

import numpy as np

from ionospark.llm import line_dedup


def docs_with_passage(rng):
    # made up for the tests: documents of random lines, a third of them with one passage of five lines
    line = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage = [line(12) for _ in range(5)]
    docs = []
    for i in range(60):
        lines = [line(rng.randint(1, 30)) for _ in range(rng.randint(2, 12))]
        if i % 3 == 1:
            at = rng.randrange(len(lines))
            lines[at:at] = passage
        docs.append((i, "\n".join(lines)))
    return docs, "\n".join(passage)


def test_a_passage_stays_in_its_first_document_only(spark):
    docs, passage = docs_with_passage(random.Random(1))
    odd = [(100, None), (101, ""), (102, docs[0][1]), (None, docs[0][1]), (103, "a\n" * 400), (0, docs[0][1]),
           (104, "\n".join([passage] * 3))]
    df = spark.createDataFrame([(*d, 1) for d in docs + odd], "doc_id long, text string, runs int")
    got = line_dedup.remove_repeated_lines(df)
    assert got.columns == df.columns
    rows = [(r.doc_id, r.text) for r in got.collect()]
    kept = dict(r for r in rows if r[0] is not None)
    for i, text in docs:
        if i % 3 != 1 or i == 1:
            assert kept[i] == text
        else:
            assert kept[i] == text.replace(passage + "\n", "").replace("\n" + passage, "")
    assert 102 not in kept and 104 not in kept  # nothing of their own
    assert kept[100] is None and kept[101] == "" and (None, docs[0][1]) in rows and rows.count((0, docs[0][1])) == 2
    assert 0 < len(kept[103]) < 100  # a repetition within one document
    assert line_dedup.remove_repeated_lines(df, drop_emptied=False).count() == len(docs) + len(odd)
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0


def test_frequent_lines_inside_a_repeated_passage(spark):
    # made up for the tests: every line of the passage also stands in eight unrelated earlier documents
    passage = [f"w{i} " * 6 + "end" for i in range(5)]
    docs = [(i, passage[i % 5] + f"\nother {i}" * 12) for i in range(40)]
    docs += [(50, "\n".join([*passage[:4], "x"])), (51, "\n".join(["y", *passage])), (52, "\n".join(["z", *passage]))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    # the first document with the first four lines lacks the fifth, which the second one has
    assert kept == dict(docs[:41]) | {51: "y\n" + passage[4], 52: "z"}


def test_all_lines_of_repeated_runs_go(spark):
    rng = random.Random(3)
    docs = [[rng.choice(["", "a", "b c", "d e f", "g h i j k"]) for _ in range(rng.randint(1, 12))] for _ in range(150)]
    want, seen = {}, set()
    for i, lines in enumerate(docs):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line.split()) for line in run) >= 8:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    df = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(docs)], "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(df, min_words=8, drop_emptied=False)
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_windows_guarantee_a_common_fingerprint():
    rng = random.Random(2)
    for _ in range(200):
        run = [(rng.randrange(50), rng.randint(0, 9)) for _ in range(rng.randint(1, 12))]
        if sum(w for _, w in run) < 20:
            continue
        marks = []
        for _ in range(2):
            around = [[(rng.randrange(50, 99), rng.randint(0, 9)) for _ in range(rng.randint(0, 6))] for _ in range(2)]
            lines = around[0] + run + around[1]
            found = line_dedup.windows(np.array([w for _, w in lines]), 20)
            marks.append({*line_dedup.window_hashes(np.array([h for h, _ in lines], np.uint64), *found).tolist()})
        assert marks[0] & marks[1]
