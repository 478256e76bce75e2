from collections import defaultdict
from os.path import commonprefix

import pytest

from ledgersift.llm import frames, line_dedup, queries
from ledgersift.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus,
    uses_python_workers,
)
from tests.support import read_records


def one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def brute_force(texts, max_edits=1):
    seen_by_length, rows = defaultdict(set), []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        exact_count = 0
        near_count = 0
        for line in lines:
            candidates = (
                other
                for length in range(len(line) - 1, len(line) + 2)
                for other in seen_by_length[length]
            )
            if not line.strip(" \t\r\v\f"):
                retained_lines.append(line)
                continue
            if line in seen_by_length[len(line)]:
                exact_count += 1
            elif max_edits and any(one_edit_apart(line, other) for other in candidates):
                near_count += 1
            else:
                retained_lines.append(line)
            seen_by_length[len(line)].add(line)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                exact_count,
                near_count,
            )
        )
    return rows


def misspelled_texts():
    """Generate texts whose lines are deliberately corrupted by one or two edits at random positions."""
    generator, lines = TextGenerator(1), []
    for length in (1, 2, 3, 4, 11, 12, 13, 25, 143, 144, 145, 700):
        variants = ["".join(generator.choices("ab𝒜 ", k=length))]
        for _ in range(40):
            line = generator.choice(variants)
            for _ in range(generator.randint(1, 2)):
                pos = generator.choice(
                    [0, len(line), len(line) // 2, generator.randint(0, len(line))]
                )
                line = (
                    line[:pos]
                    + generator.choice(["", "a", "é"])
                    + line[pos + generator.randint(0, 1) :]
                )
            variants.append(line)
        lines += variants
    generator.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize("max_edits", [0, 1])
def test_dedup_matches_brute_force_without_python_workers(
    spark, monkeypatch, max_edits
):
    def check_and_materialize(df):
        assert not uses_python_workers(df)
        return frames.settle(df)

    monkeypatch.setattr(line_dedup, "settle", check_and_materialize)
    texts = misspelled_texts()
    result = check_and_materialize(dedup_lines(make_corpus(spark, texts), max_edits))
    assert sorted(result.collect()) == brute_force(dict(enumerate(texts)), max_edits)


def test_handles_edge_case_rows_long_lines_and_skew(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    line = " ".join(TextGenerator(2).words(60_000))
    pages = [f"\nmenu\n\npage {chr(0x4E00 + i)} of many\n" for i in range(2000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        line,
        line[:-9] + line[-8:],
        f"x{line}x",
        "a" * 5000,
        "a" * 5001,
        *pages,
    ]
    docs = make_corpus(
        spark, [*texts, "one", "one", "no id"], [*range(len(texts)), 3, 11, None]
    )
    expected = brute_force(dict(enumerate(texts)))
    assert sorted(dedup_lines(docs).collect()) == sorted(
        [*expected, expected[3], expected[11]]
    )
    assert [row[-1] for row in expected[16:21]] == [0, 1, 0, 0, 1]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_corpus(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(small_dir, "documents")}
    assert sorted(
        queries.deduplicated_lines(spark, small_dir).collect()
    ) == brute_force(texts)
