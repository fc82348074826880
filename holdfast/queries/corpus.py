"""Queries that route, render and tokenize examples."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.words import word_count
from holdfast.models.subwords import SubwordTokenizers
from holdfast.models.tokenizers import RunTokenizer
from holdfast.operators import routing, tokens
from holdfast.plans import corpus
from holdfast.queries import inputs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_tasks, read_texts
from holdfast.tasks import Task


def required_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each task's required fields, per folder and split."""
    return routing.audit_required_values(read_table(spark, data_dir, "mixed_examples"))


def unknown_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the task tags with no prompt template, and the first occurrence of each."""
    templates = read_table(spark, data_dir, "prompt_templates")
    return routing.find_unknown_tasks(
        read_table(spark, data_dir, "mixed_examples"), templates
    )


def route_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each mixed row's task-specific fields, then number and write the rows in input order."""
    return corpus.route_rows(
        read_table(spark, data_dir, "mixed_examples"), scratch_path(spark, "routed")
    )["routed"]


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to its canonical form, with ``known`` set to false if it matches no class."""
    return inputs.read_source_examples(
        spark,
        data_dir,
        raw_label=inputs.raw_label,
        target=Task.target,
        known=lambda task: task.target().isin(task.classes),
    ).drop("split")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each example's prompt, without the answer."""
    return inputs.read_source_examples(
        spark, data_dir, read_tasks(spark, data_dir), prompt=Task.prompt
    )


def training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each example's prompt followed by its answer."""
    return inputs.read_source_examples(
        spark,
        data_dir,
        read_tasks(spark, data_dir),
        read_texts,
        text=Task.training_text,
    )


def build_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and validation texts for every folder whose task tags are all known."""
    mixed = read_table(spark, data_dir, "mixed_examples")
    return corpus.build_corpus(
        mixed, scratch_path(spark, "corpus"), read_tasks(spark, data_dir)
    )["corpus"]


def replay_variant_to_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replay run's corpus directly from the two source datasets."""
    qa, stress = read_tasks(spark, data_dir)
    base = read_table(spark, data_dir, "stress_posts")
    replay = read_table(spark, data_dir, "qa_examples")
    return corpus.replay_variant_to_corpus(
        base, replay, scratch_path(spark, "replay"), stress, qa
    )["corpus"]


def prepare_finetune_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder is ready for fine-tuning, and its size using the initial checkpoint's vocabulary."""
    return corpus.prepare_finetune_inputs(
        read_texts(spark, data_dir, "mixed_examples"),
        inputs.read_families(spark, data_dir),
        inputs.read_vocabularies(spark, data_dir),
        scratch_path(spark, "finetune-inputs"),
        read_tasks(spark, data_dir),
    )["summary"]


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train and val texts as token ids and attention masks, using the untuned model's vocabulary."""
    return tokens.tokenize(
        _load_trainer_texts(spark, data_dir), _tokenizer(spark, data_dir)
    )


def tokenize_with_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode untruncated train and val texts as subword ids and masks, using each dataset's parent run tokenizer."""
    tokenizers = SubwordTokenizers(read_table(spark, data_dir, "subword_tokenizers"))
    texts = _load_trainer_texts(spark, data_dir)
    families = inputs.read_families(spark, data_dir)
    return corpus.tokenize_datasets(
        texts, families, tokenizers, scratch_path(spark, "subwords")
    )["tokens"]


def pad_token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tokenized texts into right-padded batches of eight."""
    return tokens.pad_batches(
        _load_trainer_texts(spark, data_dir), _tokenizer(spark, data_dir)
    )


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training texts whose answer would be truncated at each candidate maximum length."""
    return tokens.audit_truncation(_compute_text_lengths(spark, data_dir))


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of training text length, to help choose a maximum length."""
    return tokens.estimate_length_quantiles(_compute_text_lengths(spark, data_dir))


def _load_trainer_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_text(spark, data_dir).where("split IN ('train', 'val')")


def _tokenizer(spark: SparkSession, data_dir: str) -> RunTokenizer:
    return RunTokenizer(inputs.read_vocabularies(spark, data_dir), inputs.UNTUNED_RUN)


def _compute_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_text(spark, data_dir).select(
        "dataset", "split", word_count("text").alias("n_tokens")
    )
