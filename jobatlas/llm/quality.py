"""Score document quality with rule-based weak supervision, using only built-in DataFrame functions.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximisation (Dawid and
Skene, 1979) estimates each rule's accuracy on good and bad documents from the agreement between rules.
Documents are classified by posterior probability, so a single unreliable rule cannot reject one.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobatlas.functions.columns import bind_once
from jobatlas.llm.columns import WORD_PATTERN, text_or_empty, split_on_whitespace
from jobatlas.sources.storage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8

# Votes are aggregated by pattern: n rules produce at most 3 ** n patterns, regardless of corpus size.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in for "
    "der die das und den von zu mit ist nicht "
    "le la les de des et un une que est "
    "el los las y en del por con se"
).split()

# Prior accuracy of each rule on good and bad documents, and the prior's weight as a pseudo-count of votes.
_PRIOR_ACCURACIES, _PRIOR_VOTES = (0.95, 0.6), 4


@dataclass(frozen=True)
class Rule:
    """Labelling function over quality signals. The SQL predicate `bad` takes precedence over `good`."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.85 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.1 * n_letters"),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("stop_words", "n_words >= 50 AND n_stop_words < 2", "n_stop_words >= 4"),
    Rule(
        "sentences",
        "n_words > 100 * (n_sentences + 1)",
        "n_words BETWEEN 4 * n_sentences + 1 AND 40 * n_sentences",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class prior for good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_iter: int = 200,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the document count of each vote pattern."""
        model, previous = cls(0.5, (_PRIOR_ACCURACIES,) * n_rules), {}
        for _ in range(max_iter):
            posteriors = {votes: model.posterior(votes) for votes in pattern_counts}
            if all(
                abs(posterior - previous.get(votes, 2)) < 1e-9
                for votes, posterior in posteriors.items()
            ):
                break
            good_counts = {
                votes: count * posteriors[votes]
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            accuracies = tuple(
                (
                    _estimate_rule_accuracy(good_counts, i, GOOD),
                    _estimate_rule_accuracy(bad_counts, i, BAD),
                )
                for i in range(n_rules)
            )
            model, previous = (
                cls(
                    (math.fsum(good_counts.values()) + 1)
                    / (sum(pattern_counts.values()) + 2),
                    accuracies,
                ),
                posteriors,
            )
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's contribution to the log odds of good, by vote. Rules worse than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(good_acc / (1 - bad_acc)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - good_acc) / bad_acc), 0.0),
            }
            for good_acc, bad_acc in self.accuracies
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        odds = self._prior_odds() * math.exp(
            sum(weight[vote] for weight, vote in zip(self.weights(), votes))
        )
        return odds / (1 + odds)

    def posterior_column(self, votes: Column) -> Column:
        log_odds_terms = [
            lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[votes[rule_index] - BAD]
            for rule_index, weight in enumerate(self.weights())
        ]
        return 1 / (1 + exp(-sum(log_odds_terms, lit(math.log(self._prior_odds())))))

    def _prior_odds(self) -> float:
        return self.good_share / (1 - self.good_share)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return each document's signals, `votes`, posterior `quality` and `kept` flag, along with the fitted model.

    Texts are scanned once and never shuffled. Null texts are treated as empty, and a document on which
    all rules abstain is scored with the fitted class prior. Duplicate rows and null ids are included in
    both the fit and the output. Other columns are ignored. Empty input returns no rows and the initial model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules")
    votes_df = materialize(compute_quality_signals(docs)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    scored_df = votes_df.withColumn("quality", model.posterior_column(col("votes")))
    return scored_df.withColumn("kept", col("quality") >= min_quality), model


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return doc_id and the counts available to quality rules, computed over the full text."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": split_on_whitespace(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    signals = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_plain_words": regexp_count(
            text, lit(r"""(?<!\S)["(]?\p{L}[\p{L}\p{M}'’-]*+[")]?[.,;:!?]?(?!\S)""")
        ),
        "n_stop_words": size(array_intersect(words, lit(STOP_WORDS))),
        "n_sentences": regexp_count(text, lit(r"[.!?](?!\S)")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return split_df.select(
        "doc_id", *[count.cast("long").alias(name) for name, count in signals.items()]
    )


def _hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of `REPEAT_WINDOW` words by repeatedly doubling the width."""

    def widen_windows(hashes: Column, offset: int) -> Column:
        def combine_hashes(current: Column) -> Column:
            count = size(current) - offset
            return zip_with(
                F.slice(current, 1, count),
                F.slice(current, offset + 1, count),
                lambda a, b: xxhash64(a, b),
            )

        return bind_once(hashes, combine_hashes)

    hashes, width = words, 1
    while offset := min(width, REPEAT_WINDOW - width):
        hashes, width = widen_windows(hashes, offset), width + offset
    return hashes


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(sorted_windows, find_duplicate_starts), count_covered_words
            )
        )

    return when(
        size(words) > REPEAT_WINDOW,
        bind_once(_hash_windows(words), count_repeated_words),
    ).otherwise(0)


def _estimate_rule_accuracy(
    pattern_counts: Mapping[tuple[int, ...], float], rule_index: int, label: int
) -> float:
    """Return a rule's smoothed accuracy on documents of one class, excluding abstentions."""
    correct_votes = math.fsum(
        count for votes, count in pattern_counts.items() if votes[rule_index] == label
    )
    total_votes = math.fsum(
        count for votes, count in pattern_counts.items() if votes[rule_index] != ABSTAIN
    )
    return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACIES[label == BAD]) / (
        total_votes + _PRIOR_VOTES
    )
