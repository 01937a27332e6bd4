"""Text files in: saved pages and forecast requests. All contents are made up for the tests."""

import datetime as dt
import os

import pytest
from tablewise.sources.files import read_pages


def test_pages_keep_their_whole_text(spark, scratch):
    pages = {17: "<p>a\r\nb\rc\n\n</p> &amp; \u00e9\u2028<!-- x -->\n", 18: "", 19: "\ufeff<p>same</p>", 20: "\ufeff<p>same</p>"}
    for page_id, html in pages.items():
        with open(os.path.join(scratch, f"{page_id}.html"), "w", encoding="utf-8", newline="") as file:
            file.write(html)
    with open(os.path.join(scratch, "start.html"), "w") as file:
        file.write("named by no number")
    made = {r["page_id"]: r["html"] for r in read_pages(spark, scratch).collect()}
    assert len(made) == 5 and pages.items() <= made.items() and "named by no number" in made.values()
