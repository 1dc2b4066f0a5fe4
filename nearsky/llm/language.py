"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from nearsky.llm.documents import is_sample_candidate, sanitise_text
from nearsky.llm.tasks import WorkerCache, make_arrow_udf
from nearsky.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01
CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 5
MIN_MATCH_LENGTH = 4
# Softmax temperature: exceeding the smallest compressed size by this fraction makes a language e times less likely.
MARGIN_SCALE = 0.02

_MIN_INPUT_BYTES = 128
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))


def _normalise_text(text: str) -> bytes:
    """Return lower-case words joined by single spaces. Digits, punctuation and layout carry no language signal."""
    return b" ".join(text.lower().encode().translate(_TO_SPACES).split())


def train_dictionaries(
    docs: DataFrame, samples: int = 256, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a raw-content dictionary for every non-null ``lang`` from a deterministic sample of its documents.

    Args:
        docs: Labelled rows with ``doc_id``, ``text`` and ``lang``. Texts without letters are ignored.
        samples: The maximum number of documents sampled per language.
        excerpt_chars: The number of characters taken from each document, at a random offset.

    Raises:
        ValueError: There are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("doc_id", "lang", sanitise_text().alias("text")).dropna(
        subset="lang"
    )
    valid_docs = labelled.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("doc_id", "text")
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}

    doc_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    start = 1 + pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
        "int"
    )
    excerpts = valid_docs.filter(
        is_sample_candidate(col("draw"), samples, doc_count)
    ).select("lang", "draw", substring("text", start, excerpt_chars).alias("excerpt"))
    sample = top_per_group(excerpts, ["lang"], ["draw"], samples, "rank")
    content = array_join(sort_array(collect_set("excerpt")), " ")
    return {
        lang: _normalise_text(joined)
        for lang, joined in sample.groupBy("lang").agg(content).collect()
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH_LENGTH,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _LanguageClassifier:
    """Predicts the language of each text in a batch, with a confidence score and the margin over the runner-up."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        self._letter = regex.compile(r"\p{L}")
        self._compressors = [
            _build_compressor(dictionaries[lang]) for lang in self._languages
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        fields = [
            ("lang", pa.string()),
            ("score", pa.float64()),
            ("margin", pa.float64()),
        ]
        return pa.array(
            [self._classify(text) for text in texts.to_pylist()], pa.struct(fields)
        )

    def _classify(self, text: str) -> tuple[str | None, float, float]:
        if not self._languages or not self._letter.search(text):
            return None, 0.0, 0.0
        # Without padding, a very short text would be stored uncompressed, at the same size in every language.
        data = _normalise_text(text).ljust(_MIN_INPUT_BYTES, b"\0")
        # Compress in chunks, or a long text would soon back-reference itself instead of the dictionary.
        chunks = [
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        sizes = np.array(
            [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in self._compressors
            ]
        )
        relative_excess = np.sort(sizes) / sizes.min() - 1
        margin = relative_excess[1] if len(relative_excess) > 1 else 1.0
        return (
            self._languages[sizes.argmin()],
            1 / np.exp(-relative_excess / MARGIN_SCALE).sum(),
            margin,
        )


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Compress each row's full ``text`` with every language's dictionary, and add or replace four columns.

    - ``lang_pred``: the language with the smallest compressed size; ties go to the first by name.
    - ``lang_margin``: the fraction by which the runner-up's output is larger; 1 if there is no other language.
    - ``lang_score``: a confidence from 0 to 1 that grows with the margin over all other languages.
    - ``lang_rejected``: whether the margin is below ``min_margin``, e.g. for mixed languages or an unknown script.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if
    there are no dictionaries.
    """
    classify_udf = make_arrow_udf(
        WorkerCache(docs.sparkSession, _LanguageClassifier, dict(dictionaries)),
        "lang string, score double, margin double",
    )
    prediction = col("lang_pred")
    return docs.withColumn("lang_pred", classify_udf(sanitise_text())).withColumns(
        {
            "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
            "lang_margin": prediction["margin"],
            "lang_score": prediction["score"],
            "lang_rejected": prediction["lang"].isNull()
            | (prediction["margin"] < min_margin),
        }
    )
