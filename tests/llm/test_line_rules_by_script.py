"""Line rules on scripts with other marks, one-line texts and quotations; all texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from modtrace.llm.line_quality import clean_lines, line_passes

GOOD = [
    "यह एक छोटा सा गाँव है जहाँ लोग सुबह जल्दी उठते हैं।",
    "เขา ไป ตลาด ทุก วัน เพื่อ ซื้อ ผัก และ ปลา สด",
    "እኛ ዛሬ ወደ ገበያ ሄደን ብዙ ነገር ገዛን እና ተመለስን።",
    "« Oui », dit le marin à son frère, « mais pas ce soir »",
    "Sie sagte »ja« und er sagte »nein«, und so blieb es bei dem alten Plan.",
]
BAD = ["Home | News | Sport | Weather | Contact", "Read more »", "» Start » Shop » Shoes",
       "one two three four five six seven eight nine", "*** SALE *** $$$ now $$$", "Please accept cookies to go on."]


def test_lines_of_many_scripts(spark):
    rows = spark.createDataFrame([(line,) for line in GOOD + BAD], "line string")
    kept = {r["line"] for r in rows.where(line_passes(F.col("line"))).collect()}
    assert kept == set(GOOD)


@pytest.mark.parametrize("aside", ["the privacy policy of the town", "a page | a leaf | a sheet", "no!! never!! not once!!"])
def test_one_line_articles_stay(spark, aside):
    text = " ".join(f"Person{i} saw{i} place{i}, and then{i} left{i}." for i in range(12)) + f" They spoke of {aside}."
    row = clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["kept"] and row["clean_text"] == text
