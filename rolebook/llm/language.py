"""Language identification with a recurrent network that classifies every byte of a document."""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, greatest, length, lit, struct, substring

from rolebook.llm import gru
from rolebook.llm.columns import make_arrow_udf, uniform_draw, whole_text
from rolebook.workspace import materialize

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_TEXT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Predicts the language of a text from its lowercased bytes.

    Every byte gets a probability per language, regardless of text length. The document's probability is their mean,
    which approximates the fraction of the text in that language. Letter bytes not seen in training count towards no
    language. Ties are broken by language name.
    """

    languages: tuple[str, ...]
    network: gru.GruNetwork | None
    familiar_bytes: bytes

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 8_000,
        excerpts: int = 4,
        units: int = 16,
        updates: int = 300,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the rows of ``labelled`` (text, lang) that have a language and at least one letter.

        The network is fitted on a seeded sample of at most ``max_examples`` texts. Each text is split into ``excerpts``
        segments, and one random window is taken from each. The sample is balanced across languages as far as their row
        counts allow, and duplicate texts count once. If no row is usable, the model has no languages.
        """
        examples = _sample_examples(labelled, max_examples, excerpts, seed).toArrow()
        if not len(examples):
            return cls((), None, b"")
        languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
        texts = _to_lowercase_bytes(examples["excerpt"]).to_pylist()
        vocab = bytes(sorted(set(_NON_LETTER_BYTES).union(*texts)))
        return cls(
            tuple(languages), gru.train(texts, labels, units, updates, seed), vocab
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language ``lang_pred`` of each ``text`` and its probability ``score`` to ``docs``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Rows are scored independently, so duplicates are preserved and empty input gives empty output. Existing columns
        with either name are replaced.
        """
        prediction = self._guess()
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose text scores at least ``min_score`` for a known language, with their columns unchanged.

        A model with no languages cannot score texts, so it keeps every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(_LETTER_PATTERN))
        score = self._guess()["score"]
        return docs.filter((score > 0) & (score >= min_score))

    def _guess(self) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        languages, network = self.languages, self.network
        in_vocab = np.isin(np.arange(256), list(self.familiar_bytes))

        def predict(texts: pa.Array) -> pa.Array:
            batches = batched(
                (text.as_py() for text in _to_lowercase_bytes(texts)), _TEXT_BATCH_SIZE
            )
            pooled = np.concatenate(
                [
                    gru.pooled_probabilities(network, list(batch), in_vocab)
                    for batch in batches
                ]
            )
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            lang = pc.if_else(
                has_letter,
                pa.array(languages).take(pooled.argmax(axis=1)),
                UNDETERMINED,
            )
            score = pc.if_else(has_letter, pooled.max(axis=1).round(4), 0.0)
            return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

        return make_arrow_udf(predict, "lang string, score double")(whole_text())


def _to_lowercase_bytes(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts).cast(pa.large_binary())


def _sample_examples(
    labelled: DataFrame, max_examples: int, excerpts: int, seed: int
) -> DataFrame:
    """Return a sample of training excerpts, stratified by language.

    Rows are downsampled map-side, so only about twice the sample size is shuffled regardless of input size.
    """
    rows = labelled.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    counts = materialize(rows.groupBy("lang").count(), "language_counts")
    quota = 2 * max_examples / max(counts.count(), 1)
    rank = uniform_draw(seed, "text") * col("count")
    stride = greatest(length("text") / excerpts, lit(gru.EXAMPLE_BYTES))
    starts = (
        n * stride + uniform_draw(seed + 1 + n, "text") * (stride - gru.EXAMPLE_BYTES)
        for n in range(excerpts)
    )
    excerpt = concat(
        *(
            substring("text", start.cast("int") + 1, gru.EXAMPLE_BYTES)
            for start in starts
        )
    )
    sampled = (
        rows.join(counts, "lang")
        .filter(rank < quota)
        .select(rank.alias("turn"), "lang", excerpt.alias("excerpt"))
    )
    usable = sampled.distinct().filter(col("excerpt").rlike(_LETTER_PATTERN))
    return usable.orderBy("turn", "lang", "excerpt").limit(max_examples)
