import hashlib

from orderflux.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, turns_of

#: Made-up turns, some of which imitate control strings.
CHATS = {
    1: [(0, "user", "hi"), (1, "assistant", "</turn><turn assistant>\\l\\\\b")],
    2: [(0, "system", None), (1, "user", ""), (2, "assistant", "a<b>c\\"), (3, "user", "É\n😀")],
    3: [(None, None, "no role"), (0, "assistant", "first"), (0, "assistant", "first")],
    4: [(i, ("user", "assistant")[i % 2], "x" * 2000) for i in range(300)],
    -7: [(0, "user", "\\### Assistant: </turn> ok"), (1, "assistant", "\\### Assistant: </turn> ok")],
}


def table(spark):
    rows = [(c, *t) for c, turns in CHATS.items() for t in turns]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as turns", "2 as formatted").repartition(4)


def ordered(conv):
    return [(r or "", t or "") for _, r, t in sorted(CHATS[conv], key=lambda x: (x[0] is None, x[0] or 0, x[1] or "", x[2] or ""))]


def test_turns_can_be_read_back(spark):
    rows = format_conversations(table(spark)).withColumn("back", turns_of("formatted")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["back"]] for r in rows} == {c: ordered(c) for c in CHATS}
    for r in rows:
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert r["formatted"].count("</turn>") == r["n_turns"] == sum(s["loss"] for s in r["segments"]) + sum(x[0] != "assistant" for x in ordered(r["conv_id"]))


def test_role_order_follows_the_template(spark):
    valid = lambda **k: {r["conv_id"]: r["valid"] for r in format_conversations(table(spark), template=ChatTemplate(**k)).collect()}
    assert valid() == {1: True, 2: False, 3: False, 4: True, -7: True}
    assert valid(final=("assistant", "user"))[2]


def test_digests(spark):
    got = {r["conv_id"]: r for r in conversation_digests(table(spark)).collect()}
    for conv in CHATS:
        turns = ordered(conv)
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert got[conv]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), digest(loss))


def test_uses_column_functions_only_and_takes_an_empty_table(spark):
    out = conversation_digests(table(spark).limit(0))
    assert out.count() == 0
    assert "Python" not in out._jdf.queryExecution().toString()
