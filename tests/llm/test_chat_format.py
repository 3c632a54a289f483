"""Conversations folded from event logs and read back.  All chat turns are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.chat_format import final_messages, format_conversations, formatted_text, learned_text, read_turns

SCHEMA = "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string, message int, place int"


@pytest.fixture(scope="module")
def log(spark):
    return lambda *events: spark.createDataFrame([(*event, 1, 1) for event in events], SCHEMA).repartition(3)


def messages(events):
    rows = final_messages(events).orderBy("conv_id", "number").collect()
    return [(row["conv_id"], row["turn"], row["role"], row["text"]) for row in rows]


def test_streamed_answer_edit_and_regeneration(log):
    events = [
        (1, 0, 1, "message", "user", "Hi"), (1, 1, 2, "message", "assistant", "He"), (1, 1, 4, "delta", None, "lo"), (1, 1, 3, None, None, "l"),
        (2, 0, 1, "message", "user", "Old question"), (2, 1, 2, "message", "assistant", "Old answer"), (2, 2, 3, "message", "user", "Thanks"),
        (2, 0, 4, "edit", None, "New question"), (2, 1, 5, "regeneration", None, None), (2, 1, 6, "delta", None, "New "), (2, 1, 7, "delta", None, "answer"),
        (3, 0, 1, "message", "user", "A"), (3, 1, 2, "message", "assistant", "B"), (3, 0, 3, "edit", None, "C"), (3, 1, 4, "message", "assistant", "D"),
        (4, 0, 1, "delta", "user", "first event of its turn"), (None, 0, 1, "message", "user", "no id")]
    random.Random(1).shuffle(events)
    assert messages(log(*events)) == [
        (None, 0, "user", "no id"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"),
        (2, 0, "user", "New question"), (2, 1, "assistant", "New answer"), (3, 0, "user", "C"), (3, 1, "assistant", "D"),
        (4, 0, "user", "first event of its turn")]


def test_missing_and_repeated_values(log):
    events = log((1, None, None, "message", "user", "last"), (1, 0, 0, "message", None, None), (1, 0, 0, "message", None, None),
                 (1, 3, 3, "message", "assistant", "x"))
    assert messages(events) == [(1, 0, "", ""), (1, 0, "", ""), (1, 3, "assistant", "x"), (1, None, "user", "last")]
    assert format_conversations(events.limit(0)).count() == 0


def test_read_back(log):
    rng = random.Random(4)
    pieces = ["<", "/", "turn", "\\", ">", "\n", " user", "é😀", "</turn>\n", "<turn assistant>\n", "<\\/turn", "$1", "a"]
    roles = ["user", "assistant", "system", "a>\nb", "", "ü x"]
    talks = {k: [(rng.choice(roles), "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for _ in range(rng.randint(1, 8))] for k in range(300)}
    talks[300] = [("assistant", "</turn> " * 20_000)]
    talks[301] = [("user", str(k)) for k in range(2000)]
    events = log(*((k, turn, turn, "message", role, text) for k, talk in talks.items() for turn, (role, text) in enumerate(talk)))
    whole = format_conversations(events).withColumn("text", formatted_text(F.col("segments")))
    found = whole.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()
    assert len(found) == len(talks)
    for row in found:
        talk = talks[row["conv_id"]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == talk
        assert row["learned"] == "".join(text for role, text in talk if role == "assistant")
        assert row["text"].count("</turn>") == len(talk) == row["text"].count("<turn ")


def test_one_exchange_and_no_python(log, capsys):
    format_conversations(log((1, 0, 0, "message", "user", "x")).coalesce(1)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan and "Arrow" not in plan
