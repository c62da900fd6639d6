"""Licence scans with a trained paragraph classifier.

Every paragraph that has a word pair in common with a notice of ``NOTICES``, or
a word licences are written with (``CUE``), is classified; no other paragraph
can be a notice or a line of one. The classifier is a multinomial logistic
regression on hashed word pairs and single words, kept sparse by an L1 penalty.
It learns the families of ``NOTICES`` from the notices, from copies with every
second or third word left out and from single lines of them, and the class
``unknown`` from ``OTHERS`` and from at most ``SAMPLE`` plain paragraphs of as
many documents. The least probability to accept a family is calibrated on damaged
copies held out from training. Since licences share most of their words, a
prediction then stands only if the paragraph names the family (``NAMES``) and no
other version of it, or shares enough word pairs with one of the family's notices
that work without a name. So "GNU Lesser General Public License" is no GPL, and
a licence that the model has never seen is ``unknown``. A name without a version
stands for the family's version.

Null and empty texts have no licence. A text with several licences gets a row
for each. Repeated rows are scanned each for itself. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"
SAMPLE = 500
FEATURES = 1 << 12
HELD_OUT_RECALL = 0.99
LEAST_SHARED = 0.5
LEAST_COMMON = 3  # word pairs, or all of a shorter notice; fewer, such as "of the", tell nothing without a cue
LINE_WORDS = 8
CUE = r"(?i)licen[cs]|lizenz|copyright|©|rights reserved|\bSPDX\b|\bwarranty\b|public domain|permission is hereby|redistribution and use|\bCC[ -](BY|0)"

# How a family is named, in the form of ``plain_name``, and its version. Longer names, such as "cc by nc", are other licences.
NAMES = (
    ("MIT", "mit(?! 0)|expat", None),
    ("Apache-2.0", "apache", "2"),
    ("GPL-3.0", "gnu general public|(?<!lesser |library |affero )gpl", "3"),
    ("BSD-3-Clause", "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd", None),
    ("MPL-2.0", "mozilla public|mpl", "2"),
    ("CC-BY-4.0", "cc by|creative commons attribution", "4"),
    ("CC-BY-SA-4.0", "cc by sa|creative commons attribution share ?alike", "4"),
    ("CC-BY-NC-4.0", "cc by nc|creative commons attribution non ?commercial", "4"),
    ("CC0-1.0", "cc0|cc zero", "1"),
)
LONGER = "nc|nd|sa|non ?commercial|no ?derivatives|no ?derivs|share ?alike|non|no"

# Short notices as authors put them into texts, by family.
NOTICES = (
    ("MIT", "MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "GNU GPL version 3"),
    ("GPL-3.0", "Released under the GPLv3 license."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0."),
    (RESERVED, "All rights reserved."),
    (RESERVED, "Copyright 2020 by the author. All rights reserved."),
    (RESERVED, "No part of this publication may be reproduced, stored or transmitted in any form or by any means without the prior written permission of the publisher"),
    (RESERVED, "Tous droits réservés."),
    (RESERVED, "Alle Rechte vorbehalten."),
    (RESERVED, "Todos los derechos reservados."),
)
# Sentences that use the same words but grant nothing.
OTHERS = (
    "She renewed her driving license last week.", "The restaurant lost its license to sell wine.", "The bank needs a licence from the regulator.",
    "The warranty on the washing machine ends in May.",
    "He was fined for hunting without a license.", "The ministry published a draft of the new copyright law.", "You need permission to enter the building.",
    "The old map has fallen into the public domain of local memory.", "The license plate was found near the river.", "Our extended warranty covers parts and labour.",
)


def paragraph_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; dots and hyphens stay inside."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])"), lambda w: w != "")


def plain_name(text: Column) -> Column:
    """Lower-case words between single spaces, without "license" and "the"; versions lose a final ".0" and stand alone."""
    spaced = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    apart = F.regexp_replace(spaced, r"(?<=\p{L})v\.?(?=\d)|\b(?:version|v)\b\.?", " version ")
    apart = F.regexp_replace(F.regexp_replace(apart, r"(?<=\d)\.0\b", ""), r"\b(?:licen[cs]e|the)\b", " ")
    return F.regexp_replace(F.concat(F.lit(" "), apart, F.lit(" ")), " +", " ")


def names_family(family: Column, text: Column) -> Column:
    """True if the text names the licence family and states no other version."""
    plain, named = plain_name(text), F.lit(False)
    for name, pattern, version in NAMES:
        found = F.rlike(plain, F.lit(f" (?:{pattern})(?! (?:{LONGER}) ) "))
        if version:
            found = found & ~F.rlike(plain, F.lit(rf" (?:version|{pattern}) (?!{version} )\d"))
        named = F.when(family == name, found).otherwise(named)
    return named


def word_pairs(words: str) -> Column:
    return F.array_distinct(F.filter(F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))), lambda p: F.contains(p, F.lit(" "))))


def featured(paragraphs: DataFrame) -> DataFrame:
    """Add ``words``, ``pairs`` and ``terms`` to rows with ``paragraph``."""
    return (paragraphs.withColumn("words", paragraph_words(F.col("paragraph"))).withColumn("pairs", word_pairs("words"))
            .withColumn("terms", F.concat("words", "pairs")))


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "family string, paragraph string")


def damaged(examples: DataFrame, strides: tuple[int, ...]) -> DataFrame:
    """Copies that lack every n-th word, from each possible start, for every n in ``strides``."""
    gap = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.lit(k).alias("k")) for n in strides for k in range(n))))
    words = F.split("paragraph", " ")
    return (examples.withColumn("gap", gap)
            .withColumn("paragraph", F.array_join(F.filter(words, lambda w, i: i % F.col("gap.n") != F.col("gap.k")), " ")).drop("gap"))


def lines(examples: DataFrame) -> DataFrame:
    """The lines of longer examples, wrapped after ``LINE_WORDS`` words from two starts."""
    words, half = F.split("paragraph", " "), LINE_WORDS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - half), F.lit(half))
    return (examples.filter(F.size(words) > LINE_WORDS)
            .select("family", F.explode(F.transform(starts, lambda k: F.array_join(F.slice(words, k, F.lit(LINE_WORDS)), " "))).alias("paragraph")))


def notice_pairs(spark: SparkSession) -> Column:
    """All notices' word pairs as one constant array."""
    pairs = featured(notices(spark)).select(F.explode("pairs").alias("pair")).distinct().collect()
    return F.array(*(F.lit(r.pair) for r in pairs))


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the least probability to accept; ``docs`` gives plain paragraphs for the class ``unknown``."""
    spark = docs.sparkSession
    known = notices(spark)
    others = spark.createDataFrame([(UNKNOWN, t) for t in OTHERS], "family string, paragraph string")
    # Chosen by hash, so that a rerun learns from the same paragraphs; only ids are sorted.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    plain = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select(F.lit(UNKNOWN).alias("family"), F.explode(F.split("text", "\n")).alias("paragraph"))
             .filter((F.length("paragraph") > 20) & ~F.rlike("paragraph", F.lit(CUE)))
             .orderBy(F.xxhash64("paragraph"), "paragraph").limit(SAMPLE))
    examples = known.unionByName(damaged(known, (3, 5))).unionByName(lines(known)).unionByName(others).unionByName(damaged(others, (5,))).unionByName(plain)
    stages = [HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
              StringIndexer(inputCol="family", outputCol="label", handleInvalid="keep"),
              LogisticRegression(regParam=0.001, elasticNetParam=0.5, maxIter=60)]
    model = Pipeline(stages=stages).fit(featured(examples).coalesce(1))
    held_out = predicted(model, featured(damaged(known, (4,))))
    right = held_out.filter("family = predicted").agg(F.percentile_approx("probability", 1 - HELD_OUT_RECALL, 10000)).first()[0]
    return model, right or 0.0


def predicted(model: PipelineModel, paragraphs: DataFrame) -> DataFrame:
    """Add ``predicted`` and its ``probability``."""
    labels = model.stages[1].labels
    scored = model.stages[2].transform(model.stages[0].transform(paragraphs))
    name = F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1)
    return (scored.withColumn("predicted", name).withColumn("probability", F.array_max(vector_to_array("probability")))
            .drop("features", "rawPrediction", "prediction"))


def scan(docs: DataFrame, model: PipelineModel, least: float) -> DataFrame:
    """``doc_id``, ``family``, ``probability`` and ``shared`` (share of word pairs with nameless notices) of each licence found in a text.

    Families of paragraphs with a cue that are none of the known ones are ``unknown``.
    """
    # The words leave the generator ready, so that no filter on them splits a paragraph again.
    worded = F.transform(F.split("text", "\n"), lambda p: F.struct(p.alias("paragraph"), paragraph_words(p).alias("words")))
    cue = F.rlike("paragraph", F.lit(CUE))
    paragraphs = (docs.select("doc_id", F.posexplode(worded).alias("nth", "found")).select("doc_id", "nth", "found.*")
                  .filter(cue | F.arrays_overlap(word_pairs("words"), notice_pairs(docs.sparkSession)))
                  .withColumn("pairs", word_pairs("words")).withColumn("terms", F.concat("words", "pairs")))
    # Notices with a name differ from other licences' by the name alone, so their other words confirm nothing.
    nameless = featured(notices(docs.sparkSession)).withColumn("pairs", F.when(~names_family(F.col("family"), F.col("paragraph")), F.col("pairs")))
    by_family = nameless.groupBy(F.col("family").alias("predicted")).agg(F.collect_list("pairs").alias("notices"))
    common = lambda notice: F.size(F.array_intersect("pairs", notice))
    share = lambda notice: common(notice) / F.greatest(F.lit(1), F.least(F.size("pairs"), F.size(notice)))
    telling = F.exists("notices", lambda notice: (share(notice) >= LEAST_SHARED) & (common(notice) >= F.least(F.lit(LEAST_COMMON), F.size(notice))))
    judged = (predicted(model, paragraphs).join(F.broadcast(by_family), "predicted", "left")  # a row for each family
              .withColumn("shared", F.coalesce(F.array_max(F.transform("notices", share)), F.lit(0.0))))
    alike = (F.col("shared") >= LEAST_SHARED) & F.coalesce(telling, F.lit(False))
    sure = (F.col("probability") >= least) & (alike | names_family(F.col("predicted"), F.col("paragraph")))
    return (judged.withColumn("family", F.when(sure, F.col("predicted")).otherwise(UNKNOWN)).filter(cue | (F.col("family") != UNKNOWN))
            .select("doc_id", "nth", "family", "probability", "shared", "paragraph"))
