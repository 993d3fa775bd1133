"""Links that pages declare."""

from __future__ import annotations

from reelrank.llm import url_rules


def test_ampersands_of_declared_links_are_decoded(spark):
    pages = spark.createDataFrame([(f"http://a.org/{i}", f'<link rel="canonical" href="http://b.org/?a=1{amp}b=2">')
                                   for i, amp in enumerate(["&", "&amp;", "&#38;", "&#x26;"])], "url string, html string")
    assert {r.target for r in url_rules.declared_links(pages).collect()} == {"http://b.org/?a=1&b=2"}
