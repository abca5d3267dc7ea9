"""Chat windows read back to the conversations they came from."""

import hashlib
import os
import random
from collections import defaultdict

from clickpulse.llm import chat

COLUMNS = "conv_id int, turn int, role string, text string, part int, window string"
# Scraps of template marks, put together at random to look like turns.
SCRAPS = ["<", "[", "\\", "/", "s>", "INST]", "/INST]", "SYS]", "TURN]", "SAYS]", " ", "ok", "é", "\n", "</s>", "[INST] ", ""]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digests(rows):
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv, turns in talks.items():
        answers = "".join(t[3] for t in sorted(turns) if t[2] == "assistant")
        found[conv] = (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in sorted(turns))), len(answers), sha(answers))
    return found


def digests(windows):
    return {r[0]: tuple(r)[1:5] for r in chat.conversation_digests(windows).collect()}


def made_up_turns():
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "tool", "x [SAYS] ", None, ""]
    rows = [
        (rng.choice([1, 2, 3, None]), rng.choice([None, rng.randrange(-3000, 3000)]), rng.choice(roles), "".join(rng.choices(SCRAPS, k=rng.randrange(30))), 0, "")
        for _ in range(3000)
    ]
    rows += [(4, 0, "user", None, 0, ""), (5, 0, "assistant", "word " * 30_000, 0, ""), (5, 0, "assistant", "same", 0, ""), (5, 0, "assistant", "same", 0, "")]
    return rows


def test_windows_read_back_to_the_conversations(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, COLUMNS)
    assert digests(chat.format_conversations(turns, tokenizer(), budget=200, history=60)) == plain_digests(rows)
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0), tokenizer())).collect() == []


def test_odd_conversations_read_back(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert digests(chat.format_conversations(turns, tokenizer())) == plain_digests(turns.collect())


def test_windows_keep_to_the_budget_and_repeat_system_and_history(spark):
    # A made-up conversation that goes on over two parts.
    rows = [(1, 0, "system", "Be brief.", 0, "")]
    rows += [(1, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * 10, 0, "") for i in range(1, 1100)]
    found = chat.format_conversations(spark.createDataFrame(rows, COLUMNS), tokenizer(), budget=200, history=60)
    windows = found.orderBy("part", "window").collect()
    assert {w.part for w in windows} == {0, 1} and not any(w.whole for w in windows)
    next_turn = 0
    for w in windows:
        turns = chat.turns_of(w.text)
        assert w.tokens <= 200 and turns[0] == ("system", "Be brief.")
        new = [rows[next_turn + i][2:4] for i in range(len(turns) - w.repeated)]
        assert turns[w.repeated :] == new
        history = turns[1 : w.repeated]
        assert history == [r[2:4] for r in rows[next_turn - len(history) : next_turn]]
        assert next_turn == 0 or history
        learned = [w.text[s.start : s.end] for s in w.loss]
        assert learned == [text for role, text in new if role == "assistant"]
        next_turn += len(new)
    assert next_turn == len(rows)
