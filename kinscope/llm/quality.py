"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes for a document, votes against it, or abstains. No labels are used: expectation-
maximisation estimates each rule's vote distribution on good and bad documents from the agreement
between rules (Dawid and Skene, 1979). A document is kept if its posterior probability of being good
is high enough, so one unreliable rule cannot reject it but two reliable ones can.

The model cannot distinguish documents with the same votes, so fitting only needs the document count
per vote pattern. There are at most 3 ** len(rules) patterns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    char_length,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    lit,
    regexp_count,
    size,
    split,
)

from kinscope.llm.tables import row_key, stage_with_metrics, exclude_rows
from kinscope.llm.words import WHITESPACE_CHARS

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_RULES = 12

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be by this are from at "
    "le la les de des du et un une en que qui est pour dans par sur avec au "
    "der die das und den von zu mit ist nicht ein eine auf für im dem "
    "el los las y del se por con para una no su es al"
).split()


@dataclass(frozen=True)
class QualityRule:
    """SQL predicates on the `compute_text_metrics` columns; the rule abstains if neither holds."""

    name: str
    against: str = "false"
    in_favour: str = "false"


RULES = (
    QualityRule("symbols", against="n_symbols > 0.1 * n_words"),
    QualityRule("capitals", against="n_capitals > 0.3 * n_letters"),
    QualityRule("letters", against="word_chars - n_letters > 0.12 * word_chars + 40"),
    QualityRule("letterless_words", against="n_letterless_words > 0.15 * n_words"),
    QualityRule("punctuation_runs", against="n_punctuation_runs > 0.1 * n_words"),
    QualityRule("duplicate_lines", against="n_dup_lines > 0.3 * n_lines + 1"),
    QualityRule("stutter", against="n_doubled_words > 0.2 * n_words"),
    QualityRule(
        "vocabulary",
        against="n_distinct_words < least(0.3 * n_words, 8 * sqrt(n_words))",
    ),
    QualityRule(
        "word_length", against="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(
        "stop_words", "n_stop_words < 0.04 * n_words", "n_stop_words > 0.12 * n_words"
    ),
    QualityRule(
        "sentence_ends",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines > 0.8 * n_lines",
    ),
)

# Prior probabilities of a rule voting against, abstaining and voting for. The prior's weight is
# this fraction of the corpus plus a few documents. It prevents label switching, and stops a corpus
# with no low-quality documents from being split into two classes.
_BELIEF_IF_GOOD = (0.02, 0.49, 0.49)
_BELIEF_IF_BAD = (0.5, 0.4, 0.1)
_BELIEF_SHARE, _BELIEF_DOCUMENTS = 0.02, 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        p_good = self.good_share * prod(
            probs[vote] for probs, vote in zip(self.if_good, votes)
        )
        p_bad = (1 - self.good_share) * prod(
            probs[vote] for probs, vote in zip(self.if_bad, votes)
        )
        return p_good / (p_good + p_bad)

    def posterior(self, votes: Column) -> Column:
        """Return `probability` as a Spark expression over an array column of votes."""
        log_odds = lit(log(self.good_share / (1 - self.good_share)))
        for i, (good_probs, bad_probs) in enumerate(zip(self.if_good, self.if_bad)):
            log_ratios = lit(
                [log(good_probs[vote] / bad_probs[vote]) for vote in VOTES]
            )
            log_odds += log_ratios[votes[i] + 1]
        return 1 / (1 + exp(-log_odds))

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy when it does not abstain."""
        p_good, result = self.good_share, []
        for good_probs, bad_probs in zip(self.if_good, self.if_bad):
            p_correct = p_good * good_probs[FOR] + (1 - p_good) * bad_probs[AGAINST]
            p_incorrect = p_good * good_probs[AGAINST] + (1 - p_good) * bad_probs[FOR]
            result.append(p_correct / (p_correct + p_incorrect))
        return result


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `compute_text_metrics` plus base_failed, votes, quality_probability and kept.

    `base_failed` flags documents with fewer than MIN_WORDS words, or with over MAX_REPEAT_PERCENT
    of their words in repeated windows. These are never kept, which also excludes null and empty
    texts. Duplicate rows get the same score, and each counts towards the fit.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_sql = ", ".join(
        f"""CASE WHEN {rule.against} THEN {AGAINST}
                 WHEN {rule.in_favour} THEN {FOR} ELSE {ABSTAIN} END"""
        for rule in rules
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    rule_exprs = [f"{base_failed} AS base_failed", f"array({votes_sql}) AS votes"]
    with_votes, _ = stage_with_metrics(
        compute_text_metrics(docs).selectExpr("*", *rule_exprs)
    )
    pattern_counts = with_votes.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, rules
    )
    scored = with_votes.withColumn("quality_probability", model.posterior(col("votes")))
    is_likely_good = col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & is_likely_good)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their original columns."""
    return exclude_rows(
        docs, score_quality(docs, rules, min_probability).filter("NOT kept")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, row_key and counts over its full text (all 0 for a null text).

    Lines are split on line feeds, and blank lines are ignored. `n_dup_lines` counts lines equal to
    an earlier one. `n_repeat_words` counts the words in any window of REPEAT_WINDOW words that
    occurs more than once in the text, including the first occurrence.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = docs.select("doc_id", row_key(), text.alias("text")).withColumns(
        {
            "words": array_remove(split("text", f"[{WHITESPACE_CHARS}]"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    tokenized = _with_window_fingerprints(tokenized).withColumn(
        "word_chars", char_length(concat_ws("", "words"))
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(),
        "n_lines": size("lines"),
        "n_closed_lines": count_matches(r"[.!?…。\"”»)][ \t\r]*(?:\n|\z)"),
        "n_letters": col("word_chars")
        - count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"[!?#*$%&|<>=~^@]{2,}"),
        "n_letterless_words": count_matches(
            rf"(?<![^{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
        ),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_distinct_words": size(array_distinct("words")),
        "n_doubled_words": expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
    }
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "row_key", *metric_cols)


def _with_window_fingerprints(df: DataFrame) -> DataFrame:
    """Add `windows`: a 64-bit hash per sliding window of REPEAT_WINDOW words, built by doubling."""
    df = df.withColumn("windows", col("words"))
    length = 1
    while length < REPEAT_WINDOW:
        count = f"greatest(size(windows) - {length}, 0)"
        halves = f"slice(windows, 1, {count}), slice(windows, {length + 1}, {count})"
        df = df.withColumn(
            "windows", expr(f"zip_with({halves}, (a, b) -> xxhash64(a, b))")
        )
        length *= 2
    return df


def _count_words_in_repeated_windows() -> Column:
    # Bind the sorted array with a one-element transform to avoid re-sorting it on each reference.
    repeated_starts = """transform(
        array(sort_array(transform(windows, (hash, start) -> struct(hash, start)))),
        sorted -> filter(sorted, (window, i) ->
            window.hash IN (get(sorted, i - 1).hash, get(sorted, i + 1).hash)).start)[0]"""
    covered_word_count = f"""aggregate(
        sort_array({repeated_starts}),
        struct(0 AS words, -{REPEAT_WINDOW} AS last),
        (so_far, start) ->
            struct(so_far.words + least(start - so_far.last, {REPEAT_WINDOW}) words, start last)
    ).words"""
    return expr(
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered_word_count})"
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rules: Sequence[QualityRule]
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    total = sum(pattern_counts.values())
    prior_weight = _BELIEF_SHARE * total + _BELIEF_DOCUMENTS

    def estimate_vote_probs(
        weights: Mapping[tuple[int, ...], float], prior: Sequence[float]
    ) -> list[dict]:
        counts_by_rule = [
            _prior_vote_counts(rule, prior, prior_weight) for rule in rules
        ]
        for votes, weight in weights.items():
            for counts, vote in zip(counts_by_rule, votes):
                counts[vote] += weight
        return [
            {vote: n / sum(counts.values()) for vote, n in counts.items()}
            for counts in counts_by_rule
        ]

    model = LabelModel(
        0.5,
        estimate_vote_probs({}, _BELIEF_IF_GOOD),
        estimate_vote_probs({}, _BELIEF_IF_BAD),
    )
    good_counts = dict.fromkeys(pattern_counts, 0.0)
    for _ in range(_MAX_ITERATIONS):
        prev_counts, good_counts = good_counts, {
            votes: n * model.probability(votes) for votes, n in pattern_counts.items()
        }
        bad_counts = {
            votes: n - good_counts[votes] for votes, n in pattern_counts.items()
        }
        good_share = (sum(good_counts.values()) + prior_weight) / (
            total + 2 * prior_weight
        )
        model = LabelModel(
            good_share,
            estimate_vote_probs(good_counts, _BELIEF_IF_GOOD),
            estimate_vote_probs(bad_counts, _BELIEF_IF_BAD),
        )
        if (
            sum(
                abs(good_counts[votes] - prev_counts[votes]) for votes in pattern_counts
            )
            <= _TOLERANCE * total
        ):
            break
    return model


def _prior_vote_counts(
    rule: QualityRule, prior: Sequence[float], weight: float
) -> dict[int, float]:
    """Return a rule's prior pseudo-counts, reassigning votes it cannot cast to ABSTAIN."""
    counts = {vote: weight * prob for vote, prob in zip(VOTES, prior)}
    for vote, condition in ((AGAINST, rule.against), (FOR, rule.in_favour)):
        if condition == "false":
            counts[ABSTAIN] += counts[vote]
            counts[vote] = _TOLERANCE
    return counts
