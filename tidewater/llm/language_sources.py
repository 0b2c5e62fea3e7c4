"""Which languages the documents of each source are in, against what their labels say."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.language_id import LanguageModel, _unit, profiles, train_from_documents

SHARPNESS = 30.0  # how fast a lead in cosine becomes certainty: a lead of 0.1 makes 95 %


def language_chances(model: LanguageModel, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
    """Language of each text and the probability that it is right; null and 0 without a letter."""
    found = profiles(texts)
    if not model.languages:
        return [None] * len(texts), np.zeros(len(texts))
    powers = np.exp(SHARPNESS * (_unit(found) @ model.prototypes.T).astype(np.float64))
    chances, best = powers / powers.sum(axis=1, keepdims=True), powers.argmax(axis=1)
    known = found.any(axis=1)
    return [model.languages[b] if k else None for b, k in zip(best, known)], np.where(known, chances.max(axis=1), 0.0)


def languages_by_source(docs: DataFrame) -> DataFrame:
    """Per ``source`` and language found: documents, mean confidence, and how many have another ``lang``.

    The labels only train the identification; a minority of wrong ones does not change what is
    found.  They are compared without case and outer white space.  Documents without a letter
    form a row of their own, with null as language and confidence and none mislabelled.  A
    null source is one source; an empty table gives an empty result.
    """
    label = F.lower(F.trim(F.regexp_replace("lang", r"^\s+|\s+$", "")))
    rows = docs.select("doc_id", "text", "source", F.when(label != "", label).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(train_from_documents(rows))

    @F.arrow_udf("struct<language:string,chance:double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, chances = language_chances(shared.value, texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances)], names=["language", "chance"])

    found = rows.withColumn("found", identify("text")).select("source", "lang", "found.*")
    return found.groupBy("source", "language").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(F.when(F.col("language").isNotNull(), F.col("chance"))).alias("mean_confidence"),
        F.count_if(F.col("lang") != F.col("language")).alias("mislabelled"),
    )
