"""Detect licence notices with a sparse logistic regression over word unigrams and bigrams.

The classifier is trained on licence templates augmented with word dropout, both standalone and
appended to corpus paragraphs, with notice-free corpus paragraphs as negatives. Held-out examples
calibrate its probabilities and the confidence threshold below which a notice is `unknown`. A family
is reported only if the paragraph also contains most of one of that family's templates.

Spark ML fits the weights. Inference is a single SQL expression, with no Python UDF or shuffle.
"""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    from_json,
    get,
    lit,
    log,
    lower,
    min_by,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.arrays import explode_rows
from holdfast.llm.documents import text_or_empty, with_struct_fields
from holdfast.llm.license_templates import (
    COUNTEREXAMPLES,
    NO_LICENSE,
    TEMPLATES,
    UNKNOWN,
)
from holdfast.scratch import materialize

CLASSES = [NO_LICENSE, UNKNOWN, *TEMPLATES]
SAMPLE_PARAGRAPHS = 2_000
MIN_TEMPLATE_COVERAGE = 0.7
# Fraction of held-out unlisted-licence notices whose top family may pass the confidence threshold.
FALSE_FAMILY_RATE = 0.02

# A paragraph ends at a blank line, or at a line break that also ends a sentence.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|\s*\n)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_PLACEHOLDER = "xxx"
_VARIANTS = 32
_WORD_DROPOUT_PERCENT = 10
_CONTEXTS = 500
_CONTEXT_WORDS = 200
_FOLDS = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier whose size depends only on the templates.

    Attributes:
        vocabulary: Feature n-grams, in descending order of frequency in the negative sample.
        weights: For each n-gram, its weight in each of the `CLASSES`.
        intercepts: One intercept per class.
        templates: For each class, the feature indices of each of its templates.
        temperature: The divisor applied to the logits to calibrate the probabilities.
        min_confidence: The probability below which a notice's family is unknown.
    """

    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    temperature: float = 1.0
    min_confidence: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS
    ) -> "LicenseModel":
        """Train with up to `sample_paragraphs` hash-sampled paragraphs of `docs` as negatives."""
        templates = _load_templates(docs.sparkSession)
        template_rows = templates.select(
            "label", _ngrams(col("words")).alias("ngrams")
        ).collect()
        negatives = materialize(
            _sample_negative_paragraphs(docs, template_rows, sample_paragraphs)
        )
        vocabulary = _build_vocabulary(template_rows, negatives)
        examples = materialize(_build_labelled_examples(templates, negatives))
        model = cls(
            vocabulary,
            *_fit_weights(examples.filter("not held_out"), vocabulary),
            [_template_features(template_rows, name, vocabulary) for name in CLASSES],
        )
        return model._calibrated(examples.filter("held_out"))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Classify every paragraph of every document.

        Rows are scanned independently, so null ids and duplicate rows are preserved, and empty
        input gives empty output. Null and empty texts have no notices. Ties are broken by the order
        of `CLASSES`.

        Returns:
            `docs` with `notices` and `families`. Each notice has its zero-based `paragraph` index,
            `predicted` class, `probability`, `template_share` and `family`, which is `unknown`
            unless both scores meet their thresholds. `families` lists the sorted distinct families.
        """
        paragraphs = split(text_or_empty(), _PARAGRAPH_END)
        features = transform(paragraphs, lambda text: self._features(_words(text)))
        scored = transform(
            features,
            lambda ids, idx: struct(
                idx.alias("paragraph"),
                ids.alias("features"),
                self._logits(ids).alias("logits"),
            ),
        )
        positives = F.filter(scored, lambda x: x["logits"][0] < array_max(x["logits"]))
        annotated = with_struct_fields(
            docs, struct(transform(positives, self._notice).alias("notices"))
        )
        return annotated.withColumn(
            "families", sort_array(array_distinct("notices.family"))
        )

    def _features(self, words: Column) -> Column:
        """Return the distinct indices of the vocabulary n-grams found in `words`."""
        unigrams = [ngram for ngram in self.vocabulary if " " not in ngram]
        masked_words = transform(words, lambda word: when(word.isin(unigrams), word))
        matched = F.filter(
            _ngrams(masked_words), lambda ngram: ngram.isin(self.vocabulary)
        )
        vocab = _typed_literal(self.vocabulary, "array<string>")
        return transform(
            matched, lambda ngram: array_position(vocab, ngram).cast("int") - 1
        )

    def _logits(self, features: Column) -> Column:
        weights = _typed_literal(self.weights, "array<array<double>>")
        return aggregate(
            features,
            _typed_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )

    def _notice(self, scored: Column) -> Column:
        logits = scored["logits"]
        label = array_position(logits, array_max(logits)) - 1
        predicted = lit(CLASSES)[label]
        probability = _softmax(logits, array_max(logits), self.temperature)
        templates = _typed_literal(self.templates, "array<array<array<int>>>")[label]
        coverage = _max_template_coverage(scored["features"], templates)
        is_confirmed = (probability >= self.min_confidence) & (
            coverage >= MIN_TEMPLATE_COVERAGE
        )
        return struct(
            scored["paragraph"].alias("paragraph"),
            when(is_confirmed, predicted).otherwise(UNKNOWN).alias("family"),
            predicted.alias("predicted"),
            probability.alias("probability"),
            coverage.alias("template_share"),
        )

    def _calibrated(self, held_out: DataFrame) -> "LicenseModel":
        logits, label = col("logits"), col("label")
        features = self._features(col("words"))
        scored = materialize(
            held_out.select(label, self._logits(features).alias("logits"))
        )
        losses = [
            -F.sum(log(_softmax(logits, logits[label], t))) for t in _TEMPERATURES
        ]
        _, temperature = min(zip(scored.agg(*losses).first(), _TEMPERATURES))
        family_logit = array_max(
            F.slice(logits, CLASSES.index(UNKNOWN) + 2, len(TEMPLATES))
        )
        threshold = percentile(
            _softmax(logits, family_logit, temperature), 1 - FALSE_FAMILY_RATE
        )
        min_confidence = (
            scored.filter(label == CLASSES.index(UNKNOWN)).agg(threshold).first()[0]
        )
        return replace(self, temperature=temperature, min_confidence=min_confidence)


def scan_licenses(
    docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS
) -> DataFrame:
    """Fit a `LicenseModel` on the corpus and use it to `scan` that corpus."""
    return LicenseModel.fit(docs, sample_paragraphs).scan(docs)


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_WORD_PATTERN), "")


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, skipping any that contain a null word."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
        )
        return array_distinct(array_compact(concat(tokens, bigrams)))

    return transform(array(words), build_ngrams)[0]


def _softmax(logits: Column, logit: Column, temperature: float) -> Column:
    ratios = transform(logits, lambda other: exp((other - logit) / temperature))
    return 1 / aggregate(ratios, lit(0.0), lambda total, ratio: total + ratio)


def _max_template_coverage(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in `ngrams`."""
    coverages = transform(
        templates,
        lambda template: size(array_intersect(template, ngrams)) / size(template),
    )
    return coalesce(array_max(coverages), lit(0.0))


def _load_templates(spark: SparkSession) -> DataFrame:
    rows = [
        {"label": CLASSES.index(name), "text": text}
        for name, texts in (TEMPLATES | COUNTEREXAMPLES).items()
        for text in texts
    ]
    templates = spark.range(1, numPartitions=1).select(explode_rows(rows))
    return templates.select("label", _words(col("text")).alias("words"))


def _sample_negative_paragraphs(
    docs: DataFrame, template_rows: list, max_paragraphs: int
) -> DataFrame:
    """Sample corpus paragraphs, excluding possible notices (template coverage of 50% or more)."""
    paragraphs = docs.select(explode(split("text", _PARAGRAPH_END)).alias("text"))
    hashed = paragraphs.withColumn("draw", xxhash64("text"))
    bottom_k = hashed.select("draw").distinct().orderBy("draw").limit(max_paragraphs)
    sample = hashed.filter(
        col("draw") <= lit(bottom_k.agg(F.max("draw")).first()[0])
    ).distinct()
    notices = [row.ngrams for row in template_rows if CLASSES[row.label] != NO_LICENSE]
    tokenized = with_struct_fields(sample, struct(_words(col("text")).alias("words")))
    tokenized = with_struct_fields(
        tokenized, struct(_ngrams(col("words")).alias("ngrams"))
    )
    coverage = _max_template_coverage(
        col("ngrams"), _typed_literal(notices, "array<array<string>>")
    )
    return tokenized.filter(coverage < 0.5).drop("text").coalesce(1)


def _build_vocabulary(template_rows: list, negatives: DataFrame) -> list[str]:
    ngrams = {
        ngram
        for row in template_rows
        for ngram in row.ngrams
        if _PLACEHOLDER not in ngram
    }
    matched = negatives.select(explode("ngrams").alias("ngram")).filter(
        col("ngram").isin(ngrams)
    )
    counts = dict(matched.groupBy("ngram").count().collect())
    return sorted(ngrams, key=lambda ngram: (-counts.get(ngram, 0), ngram))


def _template_features(
    template_rows: list, name: str, vocabulary: list[str]
) -> list[list[int]]:
    class_ngrams = [
        row.ngrams
        for row in template_rows
        if CLASSES[row.label] == name and name in TEMPLATES
    ]
    return [list(map(vocabulary.index, ngrams)) for ngrams in class_ngrams]


def _build_labelled_examples(templates: DataFrame, negatives: DataFrame) -> DataFrame:
    """Build labelled word lists and mark a fraction of them as held out.

    Notices are templates with word dropout, and every second one is appended to a negative
    paragraph. Negative examples are the corpus paragraphs, plus template words interleaved with
    placeholders.
    """
    row_hash = col("draw")
    variant = col("variant")

    def drop_words(percent: int) -> Column:
        return F.filter(
            "words", lambda _, i: pmod(xxhash64(row_hash, i), lit(100)) >= percent
        )

    variants = templates.withColumn(
        "variant", explode(sequence(lit(1), lit(_VARIANTS)))
    )
    variants = variants.withColumn("draw", xxhash64("words", "variant"))
    bucket = pmod(row_hash, lit(_CONTEXTS))
    contexts = negatives.groupBy(bucket.alias("slot")).agg(
        min_by(F.slice("words", 1, _CONTEXT_WORDS), row_hash).alias("context")
    )
    notices = (
        variants.withColumn("slot", when(variant % 2 == 0, bucket))
        .join(broadcast(contexts), "slot", "left")
        .withColumn(
            "words",
            concat(coalesce("context", array()), drop_words(_WORD_DROPOUT_PERCENT)),
        )
    )
    interleaved = flatten(
        transform(drop_words(50), lambda word: array(word, lit(_PLACEHOLDER)))
    )
    hard_negatives = variants.filter(variant % 2 == 1).withColumn("words", interleaved)
    all_negatives = negatives.select("words", "draw").union(
        hard_negatives.select("words", "draw")
    )
    return (
        notices.select("words", "draw", "label")
        .union(all_negatives.withColumn("label", lit(CLASSES.index(NO_LICENSE))))
        .withColumn("ngrams", _ngrams(col("words")))
        .withColumn("held_out", pmod(F.hash(row_hash), lit(_FOLDS)) == 0)
    )


def _fit_weights(training: DataFrame, vocabulary: list[str]) -> tuple[list, list]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    # Use one partition: the sample is small and bounded, and every iteration runs a Spark job
    # over all of its partitions.
    model = regression.fit(vectorizer.transform(training.coalesce(1)))
    return (
        model.coefficientMatrix.toArray().T.tolist(),
        model.interceptVector.toArray().tolist(),
    )
