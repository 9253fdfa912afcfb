"""Bodies must be one JSON value and nothing else, for pages, requests and the report on both."""

import pytest
from pyspark.sql import functions as F

from marketflow.functions.scalar import is_json

ROW = '[0, "1", "1", "1", "1", "1", 59999, "1", 1, "1", "1", "0"]'
PAGES = {f"[{ROW}]": 1, f" [{ROW}, {ROW}] ": 2, f"[{ROW}]]": 0, f"[{ROW}]] and more": 0, f"[{ROW}] x": 0, f"[{ROW}": 0,
         f"[{ROW}],[{ROW}]": 0, f"[{ROW}]}}": 0, "null": 0, "": 0, "{}": 0}


def test_is_json(spark):
    texts = {"null": True, " null\n": True, "nullx": False, "[1]": True, "[1]]": False, '{"a": 1}': True, "": False, None: False}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in table.select("t", F.coalesce(is_json(F.col("t")), F.lit(False)).alias("ok")).collect()} == texts
