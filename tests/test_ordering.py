"""The sliced previous-row operator against a plain window, with a hot key and NULL keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from plinth.operators.ordering import previous_in_key


def test_matches_plain_window(spark):
    # Made-up rows: key 7 holds most of them and spans many slices; slice 4 is empty for it.
    rows = [(7, i, f"ip{i % 5}") for i in range(3000) if not 400 <= i < 500]
    rows += [(k, i * 37, f"ip{i % 3}") for k in range(20) for i in range(30)]
    rows += [(3, 5, "ip1"), (3, 5, "ip0"), (None, 1, "ipx"), (None, 250, "ipy"), (None, 900, "ipz")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = previous_in_key(df, "k", ["t", "v"], "v", "prev", F.floor(F.col("t") / 100))
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    key = lambda r: (r.k is None, r.k or 0, r.t, r.v, r.prev or "")
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
