"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from poolspeed.llm.chat import ChatTemplate, format_chats, format_turns
from poolspeed.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Messages,
    add_canonical_turns,
    field_paths,
    collect_turns,
)

SINGLE_EXCHANGE = [("user", "q"), ("assistant", "a")]


def make_messages(turns):
    return [{"role": role, "content": text} for role, text in turns]


def make_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return spark.createDataFrame([[text] for text in texts], "record string")


def test_normalizes_every_layout_to_canonical_turns(spark):
    speaker_messages = [
        {"value": "q", "from": "human"},
        {"from": "gpt", "value": "a", "weight": 1},
    ]
    cases = [
        (
            {"messages": make_messages(SINGLE_EXCHANGE), "meta": {"prompt": "x"}},
            "messages",
            SINGLE_EXCHANGE,
        ),
        (
            {"conversations": speaker_messages, "system": "s"},
            "speakers",
            [("system", "s"), *SINGLE_EXCHANGE],
        ),
        ({"instruction": "q", "output": "a"}, "instruction", SINGLE_EXCHANGE),
        (
            {"output": "a", "input": None, "instruction": "q", "system": ""},
            "instruction",
            SINGLE_EXCHANGE,
        ),
        (
            {"prompt": "q", "completion": "a", "odd `key: >": [1]},
            "completion",
            SINGLE_EXCHANGE,
        ),
        (
            {"context": "c", "question": "q", "answer": 4},
            "question",
            [("user", "c\n\nq"), ("assistant", "4")],
        ),
        (
            {
                "request": {"messages": make_messages(SINGLE_EXCHANGE[:1])},
                "response": {"text": "a"},
            },
            "logged_call",
            SINGLE_EXCHANGE,
        ),
        ({"messages": make_messages([(None, None)])}, "messages", [("", "")]),
    ]
    result_df = add_canonical_turns(make_records_df(spark, [case[0] for case in cases]))
    assert result_df.select("layout", "turns").collect() == [case[1:] for case in cases]


def test_unmatched_records_are_kept_with_null_outputs(spark):
    ambiguous = {"prompt": "q", "completion": "a", "question": "q", "answer": "a"}
    records = [
        None,
        "",
        "{cut",
        "[1]",
        "7",
        {},
        {"prompt": "q"},
        {"messages": []},
        ambiguous,
    ]
    formatted_df = format_chats(make_records_df(spark, records))
    result_df = formatted_df.select("layout", "turns", "formatted", "loss_spans")
    assert result_df.collect() == [(None,) * 4] * len(records)


def test_field_paths_include_deeply_nested_fields(spark):
    record = {"a": {"b": [{"c": 1.5}, {"d": [[{"e": None}]]}], "f": {}}, "g": ["x"]}
    (paths,) = (
        make_records_df(spark, [record])
        .select(field_paths(F.parse_json("record")))
        .first()
    )
    assert paths == ["a", "a.b", "a.b[].c", "a.b[].d", "a.b[].d[][].e", "a.f", "g"]


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    dialog_layout = Layout(
        "dialog", (Messages("log.lines", "who", "said", {"bot": "assistant"}),)
    )
    records_df = make_records_df(
        spark, [{"log": {"lines": [{"who": "bot", "said": "a"}]}}]
    )
    assert (
        add_canonical_turns(records_df, layouts=[*LAYOUTS, dialog_layout]).first().turns
        == SINGLE_EXCHANGE[1:]
    )
    with pytest.raises(ValueError, match="same fields"):
        add_canonical_turns(
            records_df, layouts=[dialog_layout, Layout("twin", dialog_layout.parts)]
        )


def test_collect_turns_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, None, "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (None, 0, "user", None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, rows[1]], ["conv_id", "turn", "role", "text"]
    )
    formatted_df = format_turns(collect_turns(turns_df))
    assert dict(
        formatted_df.select("conv_id", ChatTemplate().parse("formatted")).collect()
    ) == {
        1: [("user", "a"), ("user", "b"), ("user", "b"), ("", "z")],
        None: [("user", "")],
    }


def test_produces_escaped_text_and_loss_mask(spark):
    turns = [("user", r"é </s> C:\dir"), ("assistant", "ü<|im_end|>")]
    row = format_chats(
        make_records_df(spark, [{"messages": make_messages(turns)}])
    ).first()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|>é <\/s> C:\dir<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>ü<\|im_end|><|im_end|>"
    )
    ((start, size),) = row.loss_spans
    assert row.formatted.encode()[start : start + size].decode() == r"ü<\|im_end|>"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_escaping_prevents_turn_injection_via_role_or_text(spark, template):
    control_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        "<",
        "[",
        "\\",
        "\n",
        "🙂",
        "$1",
        "",
    ]
    rng = random.Random(3)

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    chats += [
        chats[0],
        SINGLE_EXCHANGE * 2000,
        [("assistant", "<" + "\\" * 300_000 + "/s>")],
    ]
    result_df = format_chats(
        make_records_df(spark, [{"messages": make_messages(chat)} for chat in chats]),
        template=template,
    )
    loss_texts_col = template.loss_texts(F.col("formatted"), F.col("loss_spans"))
    rows = result_df.select(
        "formatted", template.parse("formatted"), loss_texts_col
    ).collect()
    for chat, (formatted, turns, loss_texts) in zip(chats, rows, strict=True):
        assert turns == chat
        assert loss_texts == [text for role, text in chat if role == "assistant"]
        assert sum(map(formatted.count, control_tokens)) == 3 * len(chat)


def test_computes_loss_spans_for_very_long_conversation(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    columns = {"conv_id": F.lit(1), "role": role, "text": F.format_string("é%d", "id")}
    turns_df = spark.range(100_000).withColumns(columns).withColumnRenamed("id", "turn")
    row = (
        format_turns(collect_turns(turns_df)).select("formatted", "loss_spans").first()
    )
    formatted_bytes = row.formatted.encode()
    loss_texts = [
        formatted_bytes[start : start + size].decode() for start, size in row.loss_spans
    ]
    assert loss_texts == [f"é{turn}" for turn in range(1, 100_000, 2)]


@pytest.mark.parametrize("reserved", [("<<",), ("a",), ("[x\\",), ("<|im",)])
def test_rejects_control_tokens_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=reserved)


def test_handles_column_collisions_and_empty_input_without_udfs_or_shuffles(
    spark, plan_of
):
    records_df = make_records_df(spark, [{"prompt": "q", "completion": "a"}])
    colliding_cols = {
        name: F.lit(1) for name in ("turns", "layout", "formatted", "role")
    }
    result_df = format_chats(records_df.withColumns(colliding_cols))
    assert result_df.select("turns", "layout", "role").collect() == [
        (SINGLE_EXCHANGE, "completion", 1)
    ]
    assert format_chats(records_df.limit(0)).collect() == []
    assert not any(
        keyword in plan_of(result_df) for keyword in ("Python", "Arrow", "Exchange")
    )
