"""Tests for passage deduplication against hand-computed cases and brute-force window and line matching."""

import random

import pytest

from martkit.llm.passages import drop_repeated_passages, repeated_passages
from tests.llm.corpus import (
    replace_random_words,
    brute_force_components,
    documents,
    generate_text,
    split,
)
from tests.support import collect_by_key, collect_sorted_rows


def test_removes_only_long_passages_repeated_from_earlier_documents(spark):
    paragraph = generate_text("a", 120)
    passage = generate_text("b", 50)
    phrase = generate_text("c", 49)
    prefixes = [generate_text(("head", n), 30) for n in range(8)]
    suffixes = [generate_text(n, 30) for n in range(8)]
    texts = [
        f"{paragraph}\n{prefixes[0]} {passage} {suffixes[0]} {phrase}",
        f"{prefixes[1]}\n{replace_random_words(paragraph, 1, 2)}\n{suffixes[1]}",
        f"🙂 {passage} {suffixes[2]}",
        f"{prefixes[3]} " + passage.upper().replace(" ", "\n"),
        f"{prefixes[4]} {phrase} {suffixes[4]}",
        paragraph,
        "\n".join([generate_text("own", 60)] * 2),
    ]
    result = collect_by_key(repeated_passages(documents(spark, texts)), "doc_id")
    deduped_texts = [f"{prefixes[1]}\n{suffixes[1]}", f"🙂 {suffixes[2]}", prefixes[3]]
    assert [result[n].text for n in range(7)] == [
        texts[0],
        *deduped_texts,
        texts[4],
        "",
        texts[6],
    ]
    assert [result[n].n_removed_words for n in range(7)] == [0, 120, 50, 50, 0, 120, 0]
    assert [result[n].first_doc_id for n in range(7)] == [0, 0, 0, 0, None, 0, None]
    assert [tuple(span) for span in result[2].removed] == [(2, 2 + len(passage))]


def remaining_words(texts: list[str], min_words: int) -> list[list[str]]:
    lines = {
        (doc_id, line_number): line
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }
    components = brute_force_components(
        {k: line for k, line in lines.items() if len(split(line)) >= min_words},
        5,
        "0.8",
    )
    seen, remaining = set(), []
    for doc_id, text in enumerate(texts):
        tokens = split(text)
        line_keys = [key for key in lines if key[0] == doc_id]
        duplicate_mask = [
            components.get(key, key)[0] < doc_id
            for key in line_keys
            for _ in split(lines[key])
        ]
        windows = [
            tuple(tokens[n : n + min_words]) for n in range(len(tokens) - min_words + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_words] = [True] * min_words
        seen.update(windows)
        remaining.append(
            [
                word
                for word, is_duplicate in zip(tokens, duplicate_mask, strict=True)
                if not is_duplicate
            ]
        )
    return remaining


@pytest.mark.usefixtures("as_on_a_cluster")
def test_random_passage_combinations_match_brute_force(spark):
    rng = random.Random(2)
    passage_pool = [generate_text(n, rng.randint(15, 90)) for n in range(25)]

    def generate_segment() -> str:
        new_text = generate_text(rng.random(), rng.randint(1, 40))
        reused_text = replace_random_words(
            rng.choice(passage_pool), rng.randrange(10**6), rng.choice([0, 0, 1, 3])
        )
        return rng.choice([new_text, reused_text]) + rng.choice(" \n\n")

    texts = [
        "".join(generate_segment() for _ in range(rng.randint(1, 6))) for _ in range(70)
    ]
    result = repeated_passages(documents(spark, texts), min_words=20)
    expected = remaining_words(texts, 20)
    assert sum(words != split(text) for words, text in zip(expected, texts)) > 30
    assert [
        split(text) for _, text in collect_sorted_rows(result, "doc_id", "text")
    ] == expected


def test_preserves_edge_case_rows_and_drops_fully_duplicated_document(odd_docs):
    result = drop_repeated_passages(odd_docs)
    assert result.columns == odd_docs.columns
    assert collect_sorted_rows(result, "*") == collect_sorted_rows(
        odd_docs.where("doc_id IS DISTINCT FROM 7"), "*"
    )


def test_removes_passage_at_end_of_long_text_and_updates_n_chars(spark):
    long_text = generate_text("long", 400_000)
    passage = generate_text("end", 51)
    result = drop_repeated_passages(
        documents(spark, [passage, f"{long_text} {passage}"])
    )
    assert collect_sorted_rows(result, "doc_id", "text", "n_chars")[1] == (
        1,
        long_text,
        len(long_text),
    )


def test_handles_empty_table(no_docs):
    assert collect_sorted_rows(repeated_passages(no_docs)) == []
