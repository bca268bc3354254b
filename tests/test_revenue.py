"""Published revenue and campaign addresses. All rows are made up for the tests."""

from __future__ import annotations

from dedupkit.functions.text import url_parameter
from dedupkit.plans.actions import actions


def test_first_parameter_of_an_address(spark):
    given = {
        "https://a/b?utm_source=x&utm_source=y": "x", "https://a/b?c=1&utm_source=Mail%20a?b=c": "Mail%20a?b=c", "https://a/b?utm_source=&utm_source=y": None,
        "https://a/b?utm_source&utm_source=y": None, "https://a/b#?utm_source=x": None, "https://a/b?my_utm_source=x": None, "https://a/b?utm_source=x#y": "x",
        "utm_source=x": None, "": None, "?": None, "https://a/\n?utm_source=x\ny": "x\ny",
    }
    urls = spark.createDataFrame([(u,) for u in [*given, None]], "url string")
    assert {r[0]: r[1] for r in urls.select("url", url_parameter("url", "utm_source")).collect()} == given | {None: None}
