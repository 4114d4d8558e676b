"""Mails made up for this test, linked by what they quote."""

from marketlake.llm import quotes


def test_conversations(spark):
    rows = [
        (1, 10, "Hello there"), (2, 20, "Hello there"),
        (3, 30, "Thanks!\n> hello   THERE"),                       # the latest of two equal messages
        (4, 40, "Sure\n> Thanks!\n> > Hello there"),
        (5, 50, "Late\n>> hello there\n> never sent"),              # only the deeper level is known
        (6, 15, "Early\r\n> Hello there\r\n"),                      # only message 1 was there by then
        (7, 60, "> Self"), (8, 70, None), (None, 80, "> Sure"), (4, 40, "Sure\n> Thanks!\n> > Hello there"), (9, 5, "> Sure")]
    mails = spark.createDataFrame([(*r, "clash") for r in rows], "id long, sent long, text string, body string")
    got = quotes.link_conversations(mails).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.conversation_id, r.reply_to, r.depth, r.body) for r in got} == {
        1: (1, None, 0, "Hello there"), 2: (2, None, 0, "Hello there"), 3: (2, 2, 1, "Thanks!"), 4: (2, 3, 2, "Sure"),
        5: (2, 2, 1, "Late"), 6: (1, 1, 1, "Early"), 7: (7, None, 0, ""), 8: (8, None, 0, ""), 9: (9, None, 0, ""),
        None: (None, None, 0, "")}
    assert quotes.link_conversations(mails.limit(0)).count() == 0


def test_one_id_with_different_messages(spark):
    rows = [(1, 10, "first"), (1, 20, "second"), (2, 30, "> first"), (3, 40, "> second")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "id long, sent long, text string")).collect()
    assert len(got) == 4 and {r.id: r.reply_to for r in got} == {1: None, 2: 1, 3: None}


def test_long_chain(spark):
    rows = [(i, i, f"mail {i}\n> mail {i - 1}") for i in range(1, 60)]
    got = quotes.link_conversations(spark.createDataFrame(rows, "id long, sent long, text string")).collect()
    assert {(r.conversation_id, r.depth - r.id) for r in got} == {(1, -1)}


def test_replies_that_quote_parts(spark):
    """Quoting one paragraph, or answering in between, finds the original; the longest text decides."""
    first = "Dear all,\n\nthe meeting moves to Monday.\n\nPlease bring\nthe figures.\n\nThanks"
    rows = [(1, 10, first), (2, 20, "Lunch anyone?\n\nThanks"),
            (3, 30, "Fine.\n> the meeting moves\n> to Monday."),
            (4, 40, "> the meeting moves to Monday.\nFine.\n> Please bring the figures.\nWhich ones?"),
            (5, 50, "Done.\n> Please bring\n> the figures.\n>\n> Thanks"),       # the newer mail also ends in Thanks
            (6, 60, "Yes\n> Which ones?"), (7, 70, "> the meeting\nstays")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "id long, sent long, text string")).collect()
    assert {r.id: (r.conversation_id, r.reply_to) for r in got} == {
        1: (1, None), 2: (2, None), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (1, 4), 7: (7, None)}
