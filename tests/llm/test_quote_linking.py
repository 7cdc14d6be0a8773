"""Quote linking against going back through all earlier messages. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rollcall.llm import quote_linking
from rollcall.llm.quote_linking import link_quotes, mail_conversations
from rollcall.llm.tables import saved


def brute_force(messages: list[tuple]) -> set[tuple]:
    """(id, conversation, turn, reply_to, text) of (id, mailbox, time, text)."""
    earlier: dict[str, list] = {}
    top: dict = {}
    out = set()
    for i, mailbox, _, text in sorted(messages, key=lambda m: (m[2], m[0])):
        lines = (text or "").split("\n")
        own = [line for line in lines if not line.startswith(">")]
        quoted = {line[1:].strip() for line in lines if line.startswith(">")}
        quoted = {q for q in quoted if q and not q.startswith(">")}
        before = earlier.setdefault(mailbox, [])
        parent = next((j for j, said in reversed(before) if quoted and quoted <= said), None)
        top[i] = (top[parent][0], top[parent][1] + 1) if parent is not None else (i, 0)
        out.add((i, *top[i], parent, "\n".join(own).strip()))
        before.append((i, {line.strip() for line in own}))
    return out


def found(df) -> set[tuple]:
    return {tuple(r[c] for c in ("message_id", "conversation_id", "turn", "reply_to", "text")) for r in df.collect()}


def test_equals_going_back(spark):
    texts = [
        "ok", "> ok\nyes", "> yes\nok", "> ok\nyes", "> yes\nok", "> ok\nyes",
        "First line \nsecond line", ">second line\nA part is enough", "> A part is enough\n> > older\nin between\n> second line",
        "> unknown\nhm", None, "", "> \n>\nnothing quoted", ">> second line\n> hm\xa0\n  yes  ", "> First line\n> second line\nboth", "second line",
        "> second line\n> First line\nolder one", "> ok\n> yes\nno message has both",
    ]
    start = dt.datetime(2025, 5, 1, 22)
    messages = [(100 - i, "a", start + dt.timedelta(hours=i), t) for i, t in enumerate(texts)]
    messages += [(200 + i, "b", start, t) for i, t in enumerate(texts)]
    schema = "message_id long, mailbox string, sent_at timestamp, text string, id int, turn int, top int, line int, at int"
    table = spark.createDataFrame([(*m, 1, 2, 3, 4, 5) for m in messages], schema)
    assert found(link_quotes(table)) == brute_force(messages)
    turns = {r.message_id: r.turn for r in link_quotes(table).collect()}
    assert [turns[100 - i] for i in range(6)] == [0, 1, 2, 3, 4, 5]
    assert found(link_quotes(table.limit(0))) == set()


def test_rows_without_or_with_the_same_id(spark):
    at = dt.datetime(2025, 5, 1)
    rows = [(1, "a", at, "hello"), (None, "a", at, "> hello\nwho"), (2, "a", at, "> hello\nhi"), (2, "a", at + dt.timedelta(1), "> hi\nself")]
    table = spark.createDataFrame(rows, "message_id long, mailbox string, sent_at timestamp, text string")
    assert found(link_quotes(table)) == {
        (1, 1, 0, None, "hello"), (None, None, 0, None, "who"), (2, 1, 1, 1, "hi"), (2, 1, 1, 1, "self"),
    }


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/messages.parquet").select("message_id", "mailbox", "sent_at", "text").collect()
    got = {tuple(r[c] for c in ("message_id", "conversation_id", "turn", "reply_to", "own_text")) for r in mail_conversations(spark, folder).collect()}
    assert got == brute_force([tuple(r) for r in rows])


def test_work_does_not_grow_with_the_way_back(spark, monkeypatch):
    """A reply to an old message, whose two lines were since said many times, but apart."""
    tables = []
    monkeypatch.setattr(quote_linking, "saved", lambda df, name: tables.append(name) or saved(df, name))
    start = dt.datetime(2025, 5, 1)
    texts = ["ok\nyes", *["ok", "yes"] * 12, "> ok\n> yes\nboth", "> ok\n> yes\n> never said"]
    messages = [(i, "a", start + dt.timedelta(hours=i), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(messages, "message_id long, mailbox string, sent_at timestamp, text string")
    assert found(link_quotes(table)) == brute_force(messages)
    assert len(tables) < 15


def test_older_quotes_tell_equal_answers_apart(spark):
    start = dt.datetime(2025, 5, 1)
    texts = ["Is May done?", "Is June done?", "> Is May done?\nok", "> Is June done?\nok", "> > Is May done?\n> ok\nThanks", ">> Is June done?\n> ok\nGood", ">> Is July done?\n> Thanks\nBye"]
    messages = [(i, "a", start + dt.timedelta(hours=i), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(messages, "message_id long, mailbox string, sent_at timestamp, text string")
    answered = {r.message_id: r.reply_to for r in link_quotes(table, older_quotes=True).collect()}
    assert answered == {0: None, 1: None, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4}
    assert found(link_quotes(table)) == brute_force(messages)
