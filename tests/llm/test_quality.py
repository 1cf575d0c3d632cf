import random
from collections import Counter

import pytest

from kinscope.llm.quality import (
    AGAINST,
    QualityRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_words,
    make_sentence,
    split_words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_clean_text(seed):
    return " the ".join(make_sentence(100 * seed + part, 3) for part in range(20)) + "."


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \n", "#😀 ", "ab\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(150)
    ]
    rows += EDGE_CASE_DOCUMENTS
    actual = (
        compute_text_metrics(make_documents_df(spark, rows))
        .select("doc_id", *BASE_METRICS)
        .collect()
    )
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows
    )


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean_rows = [(n, make_clean_text(n)) for n in range(100)]
    clean_rows += [
        (100, make_clean_text(100).rstrip(".")),
        (None, make_clean_text(101)),
        clean_rows[0],
    ]
    # Synthetic low-quality documents.
    noise_fns = [lambda w: f"{w}###", lambda w: f"{w.upper()}!!", lambda w: f"{w} |"]
    noisy_rows = [
        (n, " ".join(map(noise_fns[n % 3], make_words(n, 60)))) for n in range(90, 110)
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, *noisy_rows, (7, None), (8, ""), (9, "Too short.")]
    )
    assert normalize_rows(drop_low_quality(docs_df).collect()) == normalize_rows(
        make_documents_df(spark, clean_rows).collect()
    )
    unpunctuated_row = score_quality(docs_df).where("doc_id = 100 AND kept").first()
    assert AGAINST in unpunctuated_row.votes


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    scored_df = score_quality(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    labelled_df = scored_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    accuracy_df = labelled_df.where("n_words >= 20").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.97


def test_clean_corpus_keeps_all_documents(spark):
    rows = [
        (n, make_clean_text(n).rstrip(".") if n % 3 == 0 else make_clean_text(n))
        for n in range(90)
    ]
    assert drop_low_quality(make_documents_df(spark, rows)).count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []


def test_label_model_recovers_simulated_rule_accuracies():
    rng = random.Random(4)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(
        pattern_counts, [QualityRule("simulated", "true", "true")] * len(accuracies)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    compute_text_metrics(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
