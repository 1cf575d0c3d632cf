import random
from collections import Counter
from math import log2

import pytest

from kinscope.llm.kneser_ney import count_ngrams, cross_entropies, estimate_models
from kinscope.llm.language import train_identifier
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, table

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti na ni",
    "lo": "lo le ra ré mo me sa",
    "zh": "жи ши до ка ну",
}


def generate_text(language, seed, count):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def brute_force_cross_entropy(training_texts, text):
    def get_ngrams(text):
        padded = f"   {text} "
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    counts = {
        4: Counter(ngram for text in training_texts for ngram in get_ngrams(text))
    }
    for n in (3, 2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        lower_order_prob = estimate_probability(ngram[1:])
        if not context_counts:
            return lower_order_prob
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    return -sum(log2(estimate_probability(ngram)) for ngram in get_ngrams(text)) / len(
        get_ngrams(text)
    )


def test_cross_entropy_matches_reference_formula(spark):
    training_texts = [generate_text("lo", seed, 12) for seed in range(8)] + [
        "한국어 한국"
    ]
    counts = count_ngrams(
        table(spark, [(0, text) for text in training_texts], "label int, text string")
    )
    texts = [generate_text("lo", 99, 10), generate_text("zh", 99, 5), "a", "한국어"]
    model = estimate_models(counts, 999)[0]
    entropies, _ = cross_entropies([f"1. {text.upper()}!" for text in texts], [model])
    assert entropies[:, 0] == pytest.approx(
        [brute_force_cross_entropy(training_texts, text) for text in texts]
    )
    assert 0 < len(estimate_models(counts, 20)[0].own.hashes) <= 4 * 20


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(language, n, 10 + n % 90), language)
        for language in ("ka", "lo")
        for n in range(600)
    ]
    rows += [
        (None, "ka"),
        ("123", "digits"),
        (generate_text("zh", 0, 50), None),
        rows[0],
    ]
    return train_identifier(
        table(spark, rows, "text string, lang string"), rejection_rate=0.05
    )


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    languages = [language for language in SYLLABLES for _ in range(100)]
    rows = [
        (n, generate_text(language, 1000 + n, 5 + n % 60))
        for n, language in enumerate(languages)
    ]
    predictions = sorted(identifier.identify(make_documents_df(spark, rows)).collect())
    assert [row.closest for row in predictions[:200]] == languages[:200]
    assert all(row.score > 0.99 for row in predictions[:200])
    assert sum(row.rejected for row in predictions[:200]) < 25
    assert all(row.rejected and row.language == "und" for row in predictions[200:])


def test_edge_case_documents(spark, identifier):
    predictions = identifier.identify(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 #"), (2, "𝒜")])
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    assert {row.doc_id for row in predictions if row.closest == "und"} == {
        9001,
        9002,
        9003,
        None,
        1,
    }
    assert all(
        row.score == 0 if row.closest == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    identifier = train_identifier(table(spark, [], "text string, lang string"))
    (row,) = identifier.identify(make_documents_df(spark, [(1, "kaki")])).collect()
    assert (row.language, row.closest, row.score) == ("und", "und", 0)
