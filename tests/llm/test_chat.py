import hashlib
from itertools import groupby

from loglens.llm import chat

# Made-up conversations with control strings, NULLs and repeated turns.
TURNS = [
    (1, 1, "assistant", "Hi <|end|> <\\|turn|> \\ <"),
    (1, 0, "user", "a <|text|>\nb"),
    (1, 2, "assistant", "| more é\U0001f600"),
    (2, 0, "user", None),
    (2, None, None, "first"),
    (2, 1, "assistant", ""),
    (2, 1, "assistant", ""),
    (3, 0, "assistant", "<"),
    (3, 1, "assistant", "|turn|>"),
    (None, 0, "system<|", "x" * 50000),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_reads_back(spark):
    got = {r.conv_id: r for r in chat.format_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conv), key=key)
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns))
        loss = "".join(t or "" for _, _, r, t in turns if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    for conv in (1, 3):
        roles = [t[2] for t in sorted(t for t in TURNS if t[0] == conv)]
        assert rows[conv].formatted.count("<|turn|>") == len(list(groupby(roles)))
    assert rows[3].formatted == "<|turn|>assistant<|text|><<|text|>|turn|><|end|>\n"


def test_empty_table(spark):
    assert chat.format_digests(spark.createDataFrame([], SCHEMA)).count() == 0
