"""Learned failure analytics: message signatures, an error-code classifier, a failure-risk model.

All three run on Spark: signatures are built from ``pyspark.sql.functions``
regular expressions, and the models are Spark ML pipelines trained on
DataFrames (naive Bayes over hashed message tokens; logistic regression over
per-run history features), so training and scoring are distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, count_where
from runwatch.operators.sequence import with_running
from runwatch.sources.tables import stored

# ---- message signatures -------------------------------------------------------------


def message_signature(message: Column | str) -> Column:
    """A message's recurring template: the whole text in lower case, variable parts masked.

    Masks, in order: quoted text, hex and UUID-like ids, numbers (with their
    unit or id suffix), then collapses white space.
    """
    c = F.col(message) if isinstance(message, str) else message
    s = F.lower(c)
    s = F.regexp_replace(s, r"'[^']*'|\"[^\"]*\"", "<str>")
    s = F.regexp_replace(s, r"\b[0-9a-f]{8,}(-[0-9a-f]{4,})*\b", "<id>")
    s = F.regexp_replace(s, r"\d+(\.\d+)?", "<n>")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def error_message_clusters(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by message signature, with the codes and jobs behind each signature.

    Reveals patterns hidden under missing, wrong or one-off codes: a signature
    carried by several codes, or by many uncoded runs, is one incident class.
    Two aggregations (per signature and code, then per signature) keep a hot
    signature from landing whole in one task.
    """
    failed = runs.where((F.col("status") == RUN_FAILED) & F.col("error_message").isNotNull()).select(
        "run_id", "job_id", "error_code", "started_at", "error_message",
        message_signature("error_message").alias("signature"),
    )
    per_code = failed.groupBy("signature", "error_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.min("error_message").alias("example"),
    )
    jobs = failed.groupBy("signature").agg(F.count_distinct("job_id").alias("affected_jobs"))
    coded = F.col("error_code").isNotNull()
    clusters = per_code.groupBy("signature").agg(
        F.sum("n").cast("long").alias("failed_runs"),
        F.sum(F.when(~coded, F.col("n")).otherwise(0)).cast("long").alias("uncoded_runs"),
        count_where(coded).alias("distinct_codes"),
        F.max_by(F.when(coded, F.col("error_code")), F.when(coded, F.struct("n", "error_code"))).alias("dominant_code"),
        F.max(F.when(coded, F.col("n"))).cast("long").alias("dominant_code_runs"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example_message"),
    )
    return clusters.join(jobs, "signature").select(
        F.xxhash64("signature").alias("signature_id"),
        "signature",
        "failed_runs",
        "affected_jobs",
        "distinct_codes",
        "dominant_code",
        "dominant_code_runs",
        "uncoded_runs",
        "first_seen",
        "last_seen",
        "example_message",
    )


# ---- error-code classifier -------------------------------------------------------------


@dataclass
class ClassifierResult:
    """Predicted codes for uncoded failures, with the model and its hold-out accuracy."""

    predictions: DataFrame
    model: PipelineModel
    holdout_accuracy: float
    labels: list[str]


def _message_pipeline(num_features: int) -> Pipeline:
    text = SQLTransformer(
        statement="SELECT *, regexp_replace(lower(error_message), '[0-9]+', ' <n> ') AS _text FROM __THIS__"
    )
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}<>_]+", minTokenLength=2)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    both = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _tokens FROM __THIS__")
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features)
    label = StringIndexer(inputCol="error_code", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[text, words, pairs, both, tf, label, nb])


def error_code_classifier(
    runs: DataFrame,
    min_label_runs: int = 50,
    train_fraction: float = 0.8,
    num_features: int = 1 << 16,
) -> ClassifierResult:
    """Learn error codes from failure messages and predict a code for failed runs that lack one.

    Labels are codes carried by at least ``min_label_runs`` failed runs with a
    message (compared exactly).  The model trains on the labelled runs whose
    ``run_id`` sorts in the lowest ``train_fraction``; accuracy is measured on
    the rest.  Runs are counted along ``run_id`` within ids that begin alike, so no
    single task sorts all runs.  The failed runs are stored first, since training and scoring pass over them repeatedly.
    """
    failed = runs.where((F.col("status") == RUN_FAILED) & F.col("error_message").isNotNull()).select(
        "run_id", "error_code", "error_message"
    )
    failed = stored(failed, "failed_runs")
    counts = failed.where(F.col("error_code").isNotNull()).groupBy("error_code").agg(F.count(F.lit(1)).alias("n"))
    label_codes = counts.where(F.col("n") >= min_label_runs).select("error_code")
    labelled = failed.join(label_codes, "error_code", "left_semi")
    positioned = with_running(
        labelled.select("run_id"), [], F.left("run_id", F.lit(8)), ["run_id"], sums={"_pos": F.lit(True)}
    )
    cutoff = int(train_fraction * positioned.count())
    first_held_out = positioned.where(F.col("_pos") == cutoff).first()
    in_training = F.lit(True) if first_held_out is None else F.col("run_id") < first_held_out.run_id
    train, holdout = labelled.where(in_training), labelled.where(~in_training)
    model = _message_pipeline(num_features).fit(train)
    labels = list(model.stages[5].labels)
    decode = F.array(*[F.lit(x) for x in labels])

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(df)
        probs = vector_to_array("probability")
        return scored.select(
            "*",
            decode[F.col("prediction").cast("int")].alias("predicted_code"),
            F.array_max(probs).alias("confidence"),
        )

    judged = predict(holdout).agg(
        count_where(F.col("predicted_code") == F.col("error_code")).alias("hits"), F.count(F.lit(1)).alias("n")
    ).first()
    accuracy = float(judged.hits) / judged.n if judged.n else float("nan")
    uncoded = failed.where(F.col("error_code").isNull())
    scored = predict(uncoded.withColumn("error_code", F.lit(None).cast("string")))
    predictions = scored.select("run_id", "predicted_code", F.col("confidence").cast("double"))
    return ClassifierResult(predictions, model, accuracy, labels)


# ---- failure-risk model ------------------------------------------------------------------

_CATEGORIES = ("criticality", "domain", "owner_team")


def run_history_features(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per catalogued run: the job's history before it (runs, failures, previous outcome) and attributes.

    All three come from running totals along (started_at, run_id), kept per job and week.
    """
    failed = F.col("status") == RUN_FAILED
    # Neither the job nor the week can be NULL, which spares ``with_running`` a shuffle of all runs.
    job = F.coalesce("job_id", F.lit("")).alias("job_id")
    narrow = runs.where(F.col("job_id").isNotNull()).select(
        "run_id", job, "started_at", failed.cast("double").alias("label")
    )
    week = F.floor(F.unix_micros("started_at") / (7 * 86_400_000_000))
    history = with_running(
        narrow,
        ["job_id"],
        F.coalesce(week, F.lit(-(1 << 62))),
        ["started_at", "run_id"],
        sums={"prior_runs": F.lit(True), "prior_failures": F.col("label")},
        latest={"prev_failed": F.col("label")},
    )
    feats = history.select(
        "run_id",
        "job_id",
        "started_at",
        "label",
        F.col("prior_runs").cast("double").alias("prior_runs"),
        F.col("prior_failures").cast("double").alias("prior_failures"),
        F.coalesce("prev_failed", F.lit(0.0)).alias("prev_failed"),
    )
    return _with_rates(feats).join(jobs.select("job_id", "sla_minutes", *_CATEGORIES), "job_id")


def _with_rates(df: DataFrame) -> DataFrame:
    # Smoothed failure rate: one pseudo-failure in ten pseudo-runs, so new jobs start near 10%.
    return df.withColumn("prior_rate", (F.col("prior_failures") + 1.0) / (F.col("prior_runs") + 10.0)).withColumn(
        "log_prior_runs", F.log1p("prior_runs")
    )


def _risk_pipeline() -> Pipeline:
    index = StringIndexer(
        inputCols=list(_CATEGORIES), outputCols=[f"_{c}_i" for c in _CATEGORIES], handleInvalid="keep"
    )
    onehot = OneHotEncoder(inputCols=[f"_{c}_i" for c in _CATEGORIES], outputCols=[f"_{c}_v" for c in _CATEGORIES])
    assemble = VectorAssembler(
        inputCols=["prior_rate", "log_prior_runs", "prev_failed", "sla_minutes", *[f"_{c}_v" for c in _CATEGORIES]],
        outputCol="features",
        handleInvalid="keep",
    )
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    return Pipeline(stages=[index, onehot, assemble, lr])


@dataclass
class RiskResult:
    """Per-job failure probability of the next run, with the model and its hold-out AUC."""

    scores: DataFrame
    model: PipelineModel
    holdout_auc: float


def run_failure_risk_model(runs: DataFrame, jobs: DataFrame, holdout_fraction: float = 0.2) -> RiskResult:
    """Train on per-run history features and score each job's next run.

    The model learns from earlier runs and is evaluated on the latest
    ``holdout_fraction`` of run start times.  Each job's next run is described
    by its full history (all runs, all failures, the last outcome).  Runs and features are
    stored first, since training and scoring pass over them repeatedly.
    """
    runs = stored(runs.select("run_id", "job_id", "started_at", "status"), "run_outcomes")
    feats = stored(run_history_features(runs, jobs), "run_features")
    cut = feats.agg(F.percentile_approx(F.unix_micros("started_at"), 1 - holdout_fraction, 10_000)).first()[0]
    train = feats.where(F.unix_micros("started_at") < cut)
    test = feats.where(F.unix_micros("started_at") >= cut)
    model = _risk_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))

    # A job's last run is the one with the most runs before it.
    per_job = feats.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("double").alias("prior_runs"),
        count_where(F.col("label") == 1.0).cast("double").alias("prior_failures"),
        F.max_by("label", "prior_runs").alias("prev_failed"),
    )
    upcoming = _with_rates(per_job).join(jobs.select("job_id", "job_name", "sla_minutes", *_CATEGORIES), "job_id")
    scored = model.transform(upcoming).select(
        "job_id",
        "job_name",
        "criticality",
        F.col("prior_runs").cast("long").alias("runs"),
        F.col("prior_failures").cast("long").alias("failures"),
        F.col("prev_failed").cast("boolean").alias("last_run_failed"),
        F.round("prior_rate", 4).alias("smoothed_failure_rate"),
        vector_to_array("probability")[1].alias("failure_probability"),
    )
    return RiskResult(scored, model, float(auc))
