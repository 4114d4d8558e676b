"""Parts of a url, rules, word cuts and verdicts on made-up addresses."""

from marketlake.llm import urls
from marketlake.llm.urls import Rule

RULES = (Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True))


def test_segment():
    counts = {"free": 50, "bets": 40, "be": 90, "reef": 9, "the": 500, "rapist": 1, "therapist": 20}
    assert urls.segment("freebets", counts, 10_000) == ["free", "bets"]
    assert urls.segment("therapist", counts, 10_000) == ["therapist"]
    assert urls.segment("zqxv", counts, 10_000) == ["zqxv"]
    assert urls.segment("", counts, 10_000) == []
    assert urls.segment("zq" * 20_000, counts, 10_000) == ["zq" * 20_000]     # unknown, however long


def test_parts_and_rules(spark):
    given = ["HTTP://A.Example.COM/en/x?q=/es/#z", "x://www.example.com/en/", "a://notexample.com/en/", "a://example.com",
             "no scheme/com/", None, "", "p://é.COM?x://y/", "a://h\nh.com/p\nq#"]
    rows = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate([*given, given[0]])],
                                 "page_id long, url string, html string, host string")
    got = {r.id: r for r in urls.judge(rows, RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(given))] == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("notexample.com", "/en/", "com/"), ("example.com", "", None), ("", "", None), ("", "", None), ("", "", None),
        ("é.com", "", None), ("h\nh.com", "/p\nq", "com/")]
    assert [got[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert urls.judge(rows.limit(0), RULES).count() == 0


def test_words_in_the_company_of_unwanted_ones_block(spark):
    html = "<p>garden rose bonus spin lucky</p><script>ignored()</script>" * 5
    hosts = ["luckycasino", "casinobonus", "luckybets", "bonusbets", "luckyspincasino"] * 8
    hosts += ["rosegarden", "garden", "rose", "gardenrose"] * 20 + ["luckybonus"]
    rows = spark.createDataFrame([(i, f"http://{h}.org/a/{i}", html) for i, h in enumerate(hosts)],
                                 "page_id long, url string, html string")
    got = {r.host: r for r in urls.judge(rows, ()).collect()}
    assert got["luckybonus.org"].words[:2] == ["lucky", "bonus"] and got["luckybonus.org"].verdict == "block"
    assert got["luckycasino.org"].verdict == "block" and got["rosegarden.org"].verdict == "allow"


def test_unwanted_topics_in_paths_block(spark):
    html = "<p>garden rose online recipe</p>" * 5
    paths = ["casino/poker", "onlinecasino", "Casino"] * 10 + ["recipe", "garden/rose", "rosegarden"] * 20
    rows = spark.createDataFrame([(i, f"http://site.net/{p}", html) for i, p in enumerate(paths)],
                                 "page_id long, url string, html string")
    got = {r.path: r for r in urls.judge(rows, ()).collect()}
    assert got["/onlinecasino"].words == ["site", "net", "/online", "/casino"]
    assert {p for p, r in got.items() if r.verdict == "block"} == {"/casino/poker", "/onlinecasino", "/Casino"}


def test_each_word_has_its_own_counts(spark):
    """The made-up names baba and rafe have equal xxhash64 values modulo 65,536."""
    hosts = ["baba-casino"] * 10 + ["rafe", "garden"] * 50 + ["baba"]
    rows = spark.createDataFrame([(i, f"http://{h}.org", "<p>garden</p>") for i, h in enumerate(hosts)],
                                 "page_id long, url string, html string")
    got = {r.host: r.verdict for r in urls.judge(rows, ()).collect()}
    assert got == {"baba-casino.org": "block", "baba.org": "block", "rafe.org": "allow", "garden.org": "allow"}


def test_names_in_any_script_and_with_numbers(spark):
    """Words beside an unwanted topic count in every script, in capitals, percent-encoded or followed by a number."""
    hosts = ["casino-удача", "casino-glück", "casino-win365"] * 10 + ["сад", "café", "garden24"] * 40
    urls_ = [f"http://{h}.org/{i}" for i, h in enumerate(hosts)]
    urls_ += ["http://site.org/%D0%A3%D0%94%D0%90%D1%87%D0%B0", "http://GLÜCK.org", "http://365.org", "http://site.org/%zz/caf%C3%A9"]
    rows = spark.createDataFrame([(i, u, "<p>garden café сад</p>") for i, u in enumerate(urls_)],
                                 "page_id long, url string, html string")
    got = {r.id: r for r in urls.judge(rows, ()).collect()}
    encoded, capital, number, broken = (got[len(hosts) + i] for i in range(4))
    assert encoded.words == ["site", "org", "/удача"] and capital.words == ["glück", "org"]
    assert capital.verdict == "block" and capital.host == "glÜck.org"
    assert got[2].words == ["casino", "win", "365", "org"] and number.words == ["org"]
    assert broken.words[:2] == ["site", "org"] and got[len(hosts) - 1].verdict == "allow"
