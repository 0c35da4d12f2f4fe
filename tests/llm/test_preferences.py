"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from routeloom.llm import queries
from routeloom.llm.preferences import ChatTemplate, format_preferences, join_parts
from tests.llm.samples import get_physical_plan, with_conflicting_columns
from tests.metering import metered


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ][::-1]


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_spans(rows, side: str) -> list[str]:
    return [row[side][start:end] for row in rows for start, end in row[f"{side}_mask"]]


def get_assistant_responses(turns) -> list[str]:
    return [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]


def count_turns(row) -> int:
    return (row.prompt + row.chosen).count("<|im_start|>")


def test_formats_pair_with_custom_template_without_python_udfs(spark):
    chosen_df = make_turns_df(
        spark,
        [
            (1, 0, "user", "2+2?"),
            (1, 1, "bot", "4 🙂"),
            (1, 2, "user", "ok"),
            (1, 3, "bot", "bye"),
        ],
    )
    rejected_df = make_turns_df(
        spark, [(1, 10, "user", "2+2?"), (1, 11, "bot", "5"), (1, 12, "user", "ok")]
    )
    actual_df = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "]", "$", " ", "bot")
    )
    completions = "[bot]4 🙂$ [user]ok$ [bot]bye$ ", "[bot]5$ [user]ok$ "
    assert actual_df.collect() == [
        (1, 0, 1, "[user]2+2?$ ", *completions, [(5, 9), (25, 29)], [(5, 7)], 1, True)
    ]
    assert not any(
        operator in get_physical_plan(actual_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_random_pairs_split_after_longest_common_prefix(spark):
    rng = random.Random(4)

    def generate_turns() -> list[tuple[str, str]]:
        roles = rng.choices(["system", "user", "assistant"], k=rng.randint(0, 3))
        return [(role, rng.choice(["", "yes", "né\n🙂"])) for role in roles]

    prefixes = {conv_id: generate_turns() for conv_id in range(300)}
    chosen, rejected = (
        {conv_id: turns + generate_turns() for conv_id, turns in prefixes.items()}
        for _ in range(2)
    )
    actual = format_preferences(
        make_turns_df(spark, make_turn_rows(chosen)),
        make_turns_df(spark, make_turn_rows(rejected)),
    ).collect()
    assert sorted(row.conv_id for row in actual) == [
        conv_id for conv_id in prefixes if chosen[conv_id] or rejected[conv_id]
    ]
    for row in actual:
        chosen_turns = chosen[row.conv_id]
        rejected_turns = rejected[row.conv_id]
        prefix_len = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1],
                    zip(chosen_turns, rejected_turns, strict=False),
                )
            )
        )
        assert row[1:6] == (
            0,
            prefix_len,
            render_turns(chosen_turns[:prefix_len]),
            render_turns(chosen_turns[prefix_len:]),
            render_turns(rejected_turns[prefix_len:]),
        )
        assert (
            extract_loss_spans([row], "chosen"),
            extract_loss_spans([row], "rejected"),
        ) == (
            get_assistant_responses(chosen_turns[prefix_len:]),
            get_assistant_responses(rejected_turns[prefix_len:]),
        )
        assert row.is_trainable == bool(
            get_assistant_responses(chosen_turns[prefix_len:])
            and get_assistant_responses(rejected_turns[prefix_len:])
        )


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "word " * 200_000
    shared_rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "lost"),
    ]
    chosen_df = make_turns_df(
        spark, [*shared_rows, *shared_rows, (1, 1, "assistant", long_text)]
    )
    [row] = format_preferences(
        chosen_df, make_turns_df(spark, [*shared_rows, (1, 1, "assistant", None)])
    ).collect()
    assert row.prompt == render_turns([("unknown", ""), ("user", "a"), ("user", "b")])
    assert (
        extract_loss_spans([row], "chosen"),
        extract_loss_spans([row], "rejected"),
    ) == ([long_text + "<|im_end|>"], ["<|im_end|>"])


def test_long_conversation_is_split_without_data_loss(spark):
    chosen_turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    rejected_turns = [
        *chosen_turns[:451],
        ("assistant", "differs"),
        *chosen_turns[452:900],
    ]
    chosen_df, rejected_df = (
        make_turns_df(spark, make_turn_rows({1: turns, 2: turns[:4]}))
        for turns in (chosen_turns, rejected_turns)
    )
    *parts, short_pair = sorted(
        format_preferences(chosen_df, rejected_df, turns_per_row=100).collect()
    )
    assert short_pair[:3] == (2, 0, 4)
    assert max(count_turns(row) for row in parts) <= 101
    for column, turns in {
        "prompt": chosen_turns[:451],
        "chosen": chosen_turns[451:],
        "rejected": rejected_turns[451:],
    }.items():
        assert "".join(row[column] for row in parts) == render_turns(turns)
    assert extract_loss_spans(parts, "rejected") == get_assistant_responses(
        rejected_turns[451:]
    )


def test_split_parts_are_not_trainable_and_join_parts_restores_pair(spark):
    chosen_turns = [(("user", "assistant")[i % 2], f"turn {i} 🙂") for i in range(2002)]
    rejected_by_id = {
        prefix_len: [
            *chosen_turns[:prefix_len],
            ("assistant", "differs"),
            *chosen_turns[prefix_len + 1 :],
        ]
        for prefix_len in (3, 2001)
    } | {0: chosen_turns}
    chosen_df = make_turns_df(
        spark,
        make_turn_rows(
            dict.fromkeys(rejected_by_id, chosen_turns) | {1: chosen_turns[:4]}
        ),
    )
    rejected_df = make_turns_df(
        spark, make_turn_rows(rejected_by_id | {1: rejected_by_id[3][:4]})
    )
    parts_df = format_preferences(chosen_df, rejected_df)
    expected_parts = [
        (conv_id, part, 2, False) for conv_id in rejected_by_id for part in (0, 1)
    ]
    actual = parts_df.select("conv_id", "part", "n_parts", "is_trainable").collect()
    assert sorted(actual) == sorted([*expected_parts, (1, 0, 1, True)])

    joined = sorted(join_parts(parts_df).collect())
    assert joined == sorted(
        format_preferences(chosen_df, rejected_df, turns_per_row=10_000).collect()
    )
    assert [(row.n_prompt_turns, row.is_trainable) for row in joined] == [
        (2002, False),
        *[(3, True)] * 2,
        (2001, True),
    ]


@pytest.mark.parametrize("numbers", [[7], [None], [None, 0, 1]])
def test_long_conversation_with_duplicate_turn_numbers_is_split(spark, numbers):
    turns_df = make_turns_df(
        spark,
        [(1, numbers[i % len(numbers)], "user", f"turn {i}") for i in range(1000)],
    )
    parts = format_preferences(turns_df, turns_df, turns_per_row=100).collect()
    assert sum(row.n_prompt_turns for row in parts) == 1000
    assert max(count_turns(row) for row in parts) < 150


def test_parts_are_balanced_and_aligned_regardless_of_turn_numbering(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chosen_turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(6000)]
    rejected_turns = [*chosen_turns[:4551], ("assistant", "differs")]
    chosen_df = make_turns_df(
        spark,
        [(1, i if i < 5999 else 2**62, *turn) for i, turn in enumerate(chosen_turns)],
    )
    rejected_df = make_turns_df(
        spark, [(1, i**3 - 500, *turn) for i, turn in enumerate(rejected_turns)]
    )
    with metered(spark) as metrics:
        parts = sorted(
            format_preferences(chosen_df, rejected_df, turns_per_row=50).collect()
        )
    assert [(row.part, count_turns(row)) for row in parts] == [
        (part, 50) for part in range(120)
    ]
    for column, turns in {
        "prompt": chosen_turns[:4551],
        "chosen": chosen_turns[4551:],
        "rejected": rejected_turns[4551:],
    }.items():
        assert "".join(row[column] for row in parts) == render_turns(turns)
    assert max(metrics.shuffled_rows) < (len(chosen_turns) + len(rejected_turns)) / 2


def test_duplicated_short_pair_is_deduplicated_to_one_row(spark):
    chosen_rows, rejected_rows = (
        [(1, 0, "user", "hi"), (1, 1, "assistant", answer)]
        for answer in ("hello", "go away")
    )
    expected_df = format_preferences(
        make_turns_df(spark, chosen_rows), make_turns_df(spark, rejected_rows)
    )
    actual_df = format_preferences(
        make_turns_df(spark, chosen_rows * 50),
        make_turns_df(spark, rejected_rows),
        turns_per_row=10,
    )
    assert actual_df.collect() == expected_df.collect()


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )


def test_job_builds_pairs_from_chosen_and_rejected_tables(spark, tmp_path):
    for side, answer in {"chosen": "hello", "rejected": "go away"}.items():
        turns_df = make_turns_df(
            spark, [(1, 0, "user", "hi"), (1, 1, "assistant", answer)]
        )
        turns_df.write.parquet(str(tmp_path / f"{side}.parquet"))
    [row] = queries.preference_pairs(spark, str(tmp_path)).collect()
    assert (row.prompt, row.is_trainable) == (render_turns([("user", "hi")]), True)
    assert extract_loss_spans([row], "chosen") + extract_loss_spans(
        [row], "rejected"
    ) == ["hello<|im_end|>", "go away<|im_end|>"]
