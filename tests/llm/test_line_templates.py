import random
import re
from collections import Counter, defaultdict

from stowhouse.llm.line_templates import remove_template_lines
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset


def test_keeps_templates_with_numeric_and_variable_fields_only_in_first_document(spark):
    def make_boilerplate(n):
        name = random_words(f"names{n}", 40)[-1] + "abcdefgh"[n]
        city = "stuvwxyz"[n] * 4
        return [
            "Accept all cookies",
            f"Page {n} of 80",
            f"Posted by {name} from {city} in the general forum today",
        ]

    rows = [
        (
            n,
            "\n".join(
                [*make_boilerplate(n)[:2], text(n, 30), "", make_boilerplate(n)[2]]
            ),
        )
        for n in range(8)
    ]
    result = collect_by_doc_id(remove_template_lines(make_documents_df(spark, rows)))
    assert (result[0].text, result[0].n_removed_lines) == (rows[0][1], 0)
    assert all(
        (result[n].text, result[n].n_removed_lines) == (text(n, 30) + "\n", 3)
        for n in range(1, 8)
    )


def test_keeps_rare_lines_numeric_lines_and_prose_with_common_prefix(spark):
    def make_lines(n):
        return [
            f"It is {text(n, 12)}",
            f"{n} {n * 7} {n * 9}",
            f"It is the {n * 'a'}x",
            "seen four times" * (n < 4),
        ]

    docs_df = make_documents_df(
        spark, [(n, "\n".join(make_lines(n))) for n in range(60)]
    )
    assert to_multiset(
        remove_template_lines(docs_df).drop("n_removed_lines")
    ) == to_multiset(docs_df)


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    rows = [(n, "same\n" + text("copy", 20)) for n in range(20)] + [
        (50, "again\n" * 20)
    ]
    assert (
        remove_template_lines(make_documents_df(spark, rows))
        .filter("n_removed_lines > 0")
        .isEmpty()
    )


def test_detects_templates_in_long_lines(spark):
    notice = random_words("notice", 60)
    rows = [
        (n, " ".join([*notice[:30], "abcdefg"[n] * 3, *notice[30:]])) for n in range(7)
    ]
    assert sorted(
        row.text
        for row in remove_template_lines(make_documents_df(spark, rows)).collect()
    ) == [""] * 6 + [rows[0][1]]


def test_long_templates_are_matched_by_constant_token_ratio(spark):
    def make_notice(n, n_tokens, n_variable):
        words = random_words(f"notice{n_tokens}-{n_variable}", n_tokens)
        for k in range(n_variable):
            words[2 + k * (n_tokens - 2) // n_variable] = "abcdefg"[n] * (k + 3)
        return " ".join(words)

    notice_specs = [(40, 4), (100, 4), (100, 30), (100, 31)]
    rows = [
        (n, "\n".join(make_notice(n, *spec) for spec in notice_specs)) for n in range(7)
    ]
    result = collect_by_doc_id(remove_template_lines(make_documents_df(spark, rows)))
    assert [result[n].text for n in range(7)] == [rows[0][1]] + [
        make_notice(n, 100, 31) for n in range(1, 7)
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    assert to_multiset(
        remove_template_lines(docs_df).drop("n_removed_lines")
    ) == to_multiset(docs_df)


def test_handles_large_line_count_and_null_doc_id(spark):
    rows = [(n, f"footer\n{text(n, 9)}") for n in (None, 1, 2, 3)] + [
        (9, "footer\n\n" * 100_000)
    ]
    result = collect_by_doc_id(remove_template_lines(make_documents_df(spark, rows)))
    assert {doc_id: row.n_removed_lines for doc_id, row in result.items()} == {
        None: 1,
        1: 0,
        2: 1,
        3: 1,
        9: 100_000,
    }


def test_empty_table(spark):
    assert remove_template_lines(make_documents_df(spark, [])).collect() == []


def reference_line_dedup(texts):
    """Remove recurring template lines from ``texts`` using a pure-Python reference implementation."""

    def mask_numeric_tokens(line):
        is_numeric = [bool(re.search("[0-9]", token)) for token in line.split()]
        return tuple(
            None if has_digit and 2 * sum(is_numeric) <= len(is_numeric) else token
            for token, has_digit in zip(line.split(), is_numeric)
        )

    def get_token_keys(masked_line):
        return [
            (len(masked_line), masked_line[:2], position, token)
            for position, token in enumerate(masked_line[2:])
        ]

    line_doc_pairs = {
        (mask_numeric_tokens(line), content)
        for content in texts
        for line in content.split("\n")
        if line.split()
    }
    support = Counter(
        key for masked_line, _ in line_doc_pairs for key in get_token_keys(masked_line)
    )

    def extract_template(masked_line):
        counts = sorted(
            (support[key] for key in get_token_keys(masked_line)), reverse=True
        )
        median = counts[len(counts) // 2] if counts else 0
        constant_keys = [
            key
            for key in get_token_keys(masked_line)
            if median >= 5 and support[key] >= max(5, median / 2)
        ]
        return (
            frozenset(constant_keys)
            if 2 + len(constant_keys) >= max(5, 0.7 * len(masked_line))
            else masked_line
        )

    doc_ids_by_template = defaultdict(set)
    for masked_line, content in line_doc_pairs:
        doc_ids_by_template[extract_template(masked_line)].add(texts.index(content))

    def should_keep(line, content):
        doc_ids = doc_ids_by_template[extract_template(mask_numeric_tokens(line))]
        return len(doc_ids) < 5 or min(doc_ids) == texts.index(content)

    return [
        "\n".join(line for line in content.split("\n") if should_keep(line, content))
        for content in texts
    ]


def test_matches_reference_implementation_on_random_notices(spark):
    rng = random.Random(0)
    notices = [
        ["Please", rng.choice(["note", "see"]), *random_words(n, rng.randint(0, 10))]
        for n in range(40)
    ]

    def random_line():
        substitution_rate = rng.choice([0, 0.1, 0.4])
        tokens = (
            (
                rng.choice([f"no{rng.randrange(50)}", *"xyz"])
                if rng.random() < substitution_rate
                else word
            )
            for word in rng.choice(notices)
        )
        return rng.choice([" ".join(tokens)] * 3 + ["", text(rng.random(), 6)])

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 6))) for _ in range(150)
    ]
    texts += rng.choices(texts, k=30)
    result = collect_by_doc_id(
        remove_template_lines(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [result[n].text for n in range(180)] == reference_line_dedup(texts) != texts
