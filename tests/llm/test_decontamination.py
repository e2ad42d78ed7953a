"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re
from itertools import groupby

from rolebook.llm import decontamination, templates
from rolebook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

QUESTION_TEMPLATE = "{a} walks {n} {u} to meet {b} at the lake and then {a} rows {m} {u} with {b}. How far does {a} travel in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Nadia", b="Tom", n=12, m=3, u="km")
SHORT_ITEM = "Name the capital of old Ruritania."
NUMERIC_ITEM = "2 3 5 7 11 13 17 19 23 29 31 37 41 43 47"


def benchmark(spark, *items):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


def test_flags_copies_and_consistent_rewrites_but_not_near_misses(spark):
    inconsistent_rewrite = "Ana walks 4 km to meet Bo at the lake and then Cy rows 9 miles with Di. How far does Ed travel in all?"
    cases = [
        (f"Here 😀 is one: {ORIGINAL_QUESTION} The end.", (7, True)),
        (ORIGINAL_QUESTION.upper().replace(" ", " | "), (7, True)),
        (ORIGINAL_QUESTION.title(), (7, True)),
        (
            QUESTION_TEMPLATE.format(
                a="Mary Ann", b="Olek", n="1,250.5", m="twenty five", u="miles"
            ),
            (7, False),
        ),
        (
            "and so " + " ".join(ORIGINAL_QUESTION.split()[:14]) + " as it were",
            (7, True),
        ),
        (f"quiz: {SHORT_ITEM.replace('Ruritania', 'Freedonia')} or pass", (8, False)),
        (NUMERIC_ITEM, (None, True)),
        (inconsistent_rewrite, None),
        (" ".join(ORIGINAL_QUESTION.split()[4:14]), None),
        (
            "Nadia buys 12 kg of pears from Tom at the market and sells 3 kg. How much has Nadia left?",
            None,
        ),
        (NUMERIC_ITEM.replace("1", "8"), None),
        ("Why not? I wonder.", (1, True)),
        ("Why not, I wonder?", None),
    ]
    benchmark_df = benchmark(
        spark,
        (7, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (8, SHORT_ITEM),
        (None, NUMERIC_ITEM),
        (1, "Why not?"),
        (2, ""),
        (3, None),
    )
    results = sorted(
        find_contamination(
            documents(spark, enumerate(text for text, _ in cases)), benchmark_df
        ).collect()
    )
    assert [
        (row.item_id, row.verbatim) if row.contaminated else None for row in results
    ] == [case[1] for case in cases]
    assert cases[0][0][results[0].start : results[0].end] == ORIGINAL_QUESTION[:-1]
    assert (results[3].coverage, results[4].coverage) == (
        1,
        14 / len(ORIGINAL_QUESTION.split()),
    )


def test_flags_match_brute_force_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 6)
    rng = random.Random(1)
    items = [generate_text(seed, 30).replace(".", "").split() for seed in range(10)]
    texts = []
    for seed in range(100, 160):
        start = rng.randrange(10)
        texts.append(
            f"{generate_text(seed, 20)} {' '.join(rng.choice(items)[start : start + rng.randint(8, 18)])} kaput"
        )

    def has_ngram_overlap(text, item):
        padded_text = " " + " ".join(text.replace(".", "").split()) + " "
        return any(
            f" {' '.join(item[i : i + 13])} " in padded_text
            for i in range(len(item) - 12)
        )

    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id in range(10)
        if has_ngram_overlap(text, items[item_id])
    ]
    assert (
        values(result_df.filter("contaminated"), "doc_id", "item_id") == expected
        and 10 < len(expected) < 50
    )


def test_slot_heavy_items_match_rewrites_but_not_slot_values_alone(spark):
    items = [
        "Tom runs 5 km Monday, 3 km Tuesday and 4 km Friday. How far?",
        "Ana buys 2 kg Monday, 3 kg Tuesday, then 4 kg Friday, 6 kg Sunday, altogether?",
        "Convert 5 km to miles",
        "what is the sum of Al 1 cm, Bo 2 cm, Cy 3 cm, Di 4 cm, Ed 5 cm",
    ]
    cases = [
        ("Mia runs 7 miles Sunday, 2 miles Thursday and 9 miles Saturday. How far?", 0),
        (
            "Bo buys 7 lb Sunday, 8 lb Monday, then 9 lb Tuesday, 5 lb Friday, altogether?",
            1,
        ),
        ("convert 5 km to miles", 2),
        ("Mia runs 7 miles Sunday, 7 hours Sunday and 7 yards Sunday. How far?", None),
        ("Fay 6 kg, Gus 7 kg, Hal 8 kg, Ida 9 kg, Jo 10 kg", None),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = find_contamination(docs_df, benchmark(spark, *enumerate(items)))
    assert values(result_df, "doc_id", "item_id") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


def test_short_items_match_only_whole_sentences(spark):
    items = [
        "Who painted Guernica first?",
        "Convert 5 km to miles",
        "Who wrote Pride and Prejudice?",
    ]
    cases = [
        ("Round one. Who painted Guernica first? Hands up!", 0),
        ("Nobody knows who painted Guernica first.", None),
        ("Who painted Olympia first?", None),
        ("Tasks\nConvert 9 km to miles\nThen rest.", 1),
        ("Sailors convert 9 km to miles all the time.", None),
        ('She asked "Who wrote War and Peace?" twice.', 2),
        ("He is the man who wrote Python and Django tutorials", None),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    results = sorted(
        find_contamination(docs_df, benchmark(spark, *enumerate(items))).collect()
    )
    assert [row.item_id for row in results] == [item_id for _, item_id in cases]
    assert cases[3][0][results[3].start : results[3].end] == "Convert 9 km to miles"


def reference_tokenizations(text):
    """Return the verbatim and template tokenizations of the text.

    Each token is (symbol, value, first sentence index, last sentence index). Slot symbols are tuples.
    """
    verbatim_tokens, typed_tokens = [], []
    for sentence_idx, sentence in enumerate(re.split(r"[.!?:\n]", text)):
        for token in re.findall(r"[A-Za-z]+|\d+", sentence):
            word = token.lower()
            is_unit = word in templates._UNITS
            is_name = token.istitle() and word not in templates._SENTENCE_STARTERS
            symbol = (
                ("number",)
                if word.isdigit()
                else ("unit",) if is_unit else ("name",) if is_name else word
            )
            verbatim_tokens.append((word, word, sentence_idx, sentence_idx))
            typed_tokens.append((symbol, word, sentence_idx))
    runs = (
        list(run)
        for _, run in groupby(
            typed_tokens, lambda token: object() if token[0] == token[1] else token[0]
        )
    )
    return verbatim_tokens, [
        (run[0][0], tuple(token[1] for token in run), run[0][2], run[-1][2])
        for run in runs
    ]


def brute_force_contains(doc_tokens, item_tokens):
    def is_word(token):
        return isinstance(token[0], str)

    num_words = sum(map(is_word, item_tokens))
    if num_words == 0 or num_words < len(item_tokens) < 5:
        return False
    needs_whole_sentence = len(item_tokens) < 5 or (
        num_words < len(item_tokens) and (len(item_tokens) < 13 or num_words < 3)
    )
    covered = set()
    window = len(item_tokens) if needs_whole_sentence else min(len(item_tokens), 8)
    for offset in range(window - len(item_tokens), len(doc_tokens) - window + 1):
        matches = [
            0 <= i + offset < len(doc_tokens) and doc_tokens[i + offset][0] == token[0]
            for i, token in enumerate(item_tokens)
        ]
        starts = [
            i
            for i in range(len(item_tokens) - window + 1)
            if all(matches[i : i + window])
        ]
        positions = {i + step for i in starts for step in range(window)}
        substitutions = {
            (item_tokens[i][1], doc_tokens[i + offset][1])
            for i in positions
            if not is_word(item_tokens[i])
        }
        if not positions or any(
            len(set(side)) < 0.8 * len(substitutions) for side in zip(*substitutions)
        ):
            continue
        last = offset + len(item_tokens) - 1
        if needs_whole_sentence:
            starts_sentence = (
                offset == 0 or doc_tokens[offset - 1][3] != doc_tokens[offset][3]
            )
            covered |= (
                positions
                if starts_sentence
                and (
                    last == len(doc_tokens) - 1
                    or doc_tokens[last][2] != doc_tokens[last + 1][2]
                )
                else set()
            )
        elif sum(is_word(item_tokens[i]) for i in positions) >= 3:
            covered |= positions
    return len(covered) >= min(len(item_tokens), 13)


def test_recalls_rewritten_questions_and_matches_brute_force_template_matcher(spark):
    rng = random.Random(2)

    def generate_pattern(seed):
        words = (
            generate_text(seed, rng.choice([4, 5, 7, 10, 16, 24]))
            .replace(".", "")
            .split()
        )
        slots = rng.choices(
            ["{a}", "{b}", "{n} {u}", "{m}", "", "", ""], k=len(words) - 1
        )
        return (
            " ".join(
                f"{word} {slot}".strip() for word, slot in zip(words, ["{a}", *slots])
            )
            + "?"
        )

    def fill_slots(pattern):
        (a, b), (n, m) = rng.sample(["Ana", "Bo", "Cy Orr", "Di", "Ed"], 2), rng.sample(
            range(999), 2
        )
        return pattern.format(a=a, b=b, n=n, m=m, u=rng.choice(["km", "kg", "euro"]))

    def fill_slots_inconsistently(pattern):
        return " ".join(map(fill_slots, pattern.split()))

    patterns = [generate_pattern(seed) for seed in range(1000, 1025)]
    items = [fill_slots(pattern) for pattern in patterns]
    leaked_texts = [
        f"{generate_text(seed, 9)} {fill_slots(patterns[seed % 25])} {generate_text(-seed, 5)}"
        for seed in range(1, 301)
    ]
    borderline_texts = [
        f"so {fill_slots(pattern)[:-1]} or not" for pattern in patterns
    ] + [*map(fill_slots_inconsistently, patterns * 2)]
    clean_texts = [fill_slots(generate_pattern(seed)) for seed in range(2000, 2100)]
    texts = leaked_texts + borderline_texts + clean_texts
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, *enumerate(items))
    )
    flags = [flag for _, flag in values(result_df, "doc_id", "contaminated")]

    item_tokenizations = [
        tokens for item in items for tokens in reference_tokenizations(item)
    ]
    assert flags == [
        any(
            brute_force_contains(doc_tokens, item_tokens)
            for doc_tokens in reference_tokenizations(text)
            for item_tokens in item_tokenizations
        )
        for text in texts
    ]
    assert all(flags[:300]) and 10 < sum(flags[300:375]) < 65 and not any(flags[375:])


def test_handles_edge_case_rows(spark):
    leaked_rows = [
        (None, ORIGINAL_QUESTION),
        (6, ORIGINAL_QUESTION),
        (7, f"{generate_text(1, 150_000)} {ORIGINAL_QUESTION}"),
        (8, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + leaked_rows)
    )
    benchmark_df = benchmark(spark, (1, ORIGINAL_QUESTION))
    result_df = find_contamination(docs_df, benchmark_df)
    assert result_df.count() == docs_df.count() and values(
        result_df.filter("contaminated"), "doc_id"
    ) == [None, 6, 7, 8, 8]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, (1, ORIGINAL_QUESTION))
        ).collect()
        == []
    )
    assert values(
        find_contamination(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark)
        ),
        "contaminated",
    ) == [False]


def test_shared_prefix_does_not_inflate_candidate_pairs_or_change_matches(
    spark, monkeypatch
):
    prefix_template = "read the {} lines below with care and then give {} short answers that fit them in {} words or less"
    prefix = prefix_template.format(4, 5, 6)
    rewritten_prefix = prefix_template.format(40, 50, 60)
    items = [f"{prefix} {generate_text(seed, 30)}" for seed in range(100)]
    items.append(f"{prefix} add 1 to it and then add 1 to that and then 1 more")
    # The last text's slot values are inconsistent with the shortest item, but it contains the prefix of all the others.
    texts = [
        *items,
        prefix,
        generate_text(500, 40),
        f"{rewritten_prefix} add 7 to it and then add 8 to that and then 9 more",
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, *enumerate(items))
    pair_counts = []
    original_candidates = decontamination._candidates

    def spy_candidates(*args):
        pair_counts.append((candidates_df := original_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    rules = (decontamination.MatchRule(), decontamination.MatchRule(common_uses=10**6))
    pruned_results, unpruned_results = (
        sorted(find_contamination(docs_df, benchmark_df, rule).collect())
        for rule in rules
    )
    assert pruned_results == unpruned_results and [
        row.item_id for row in pruned_results[:102]
    ] == [*range(101), 100]
    assert [row.contaminated for row in pruned_results[102:]] == [
        False,
        True,
    ] and pruned_results[-1].item_id != 100
    # Each item is indexed twice: verbatim and with placeholders.
    num_templates = 2 * len(items)
    assert (
        pair_counts[0] < 5 * num_templates
        and pair_counts[1] > len(items) * num_templates
    )
