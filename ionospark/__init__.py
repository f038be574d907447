"""ionospark: ionospheric scintillation analytics on GNSS receiver archives, on Spark.

The library turns raw receiver logs into level 0 observation tables, repairs
cycle slips, detrends carrier phase, removes the receiver clock, and computes
amplitude (S4) and phase (sigma-phi) scintillation indices and total electron
content per satellite-minute, plus station geometry and validation against a
co-located commercial receiver.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function that processes many recordings at once; ``recording`` is part of every
series, group and join key.
"""

__all__ = ["session", "tables"]
