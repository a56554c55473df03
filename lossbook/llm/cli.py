"""CLI for the corpus operators. Each command reads its inputs and writes Parquet.

Commands that train on labels or texts can save their model with ``--save-model``. Pass that
directory as ``--model`` in a later run to apply the same model to other documents.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lossbook.llm import model_store as store
from lossbook.llm.bpe import Tokenizer
from lossbook.llm.labels import skip_unlabelled
from lossbook.llm.language_model import LanguageModel, fit_language_model, score_texts
from lossbook.llm.main_text import extract_main_text
from lossbook.llm.packing import pack_tokens
from lossbook.llm.quality_model import AdditiveModel, fit_quality, score_quality
from lossbook.llm.quality_rules import (
    Guarantee,
    calibrate_cutoffs,
    apply_cutoffs,
    compute_signals,
)
from lossbook.llm.search import top_k
from lossbook.llm.simhash import SimHash, drop_near_duplicates
from lossbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lossbook.llm.warc import extract_pages, read_archives
from lossbook.runtime.session import build_session
from lossbook.runtime.storage import exists

log = logging.getLogger("lossbook")

Model = TypeVar("Model")

_PATHS = {
    "archives": "folder of .warc.zst files",
    "records": "Parquet that unpack wrote",
    "pages": "Parquet with page_id, url and html",
    "documents": "Parquet with doc_id and text",
    "training": "Parquet with the text to learn from",
    "labels": "Parquet with doc_id, and quality or toxic as 0 or 1",
    "model": "folder that --save-model wrote in an earlier run of this command",
    "vectors": "Parquet with vec_id and embedding",
    "queries": "Parquet with the vec_id and embedding to search for",
    "tokenizer": "JSON file of a BPE tokenizer with word ends",
    "output": "folder for the result, which must not exist yet",
}
# Default value and help text for each optional argument.
_SETTINGS = {
    "stratum": ("lang", "column whose values each get a guarantee"),
    "max-false-rejection": (
        Guarantee.max_false_rejection,
        "share of good texts that may be lost",
    ),
    "max-distance": (
        SimHash.max_distance,
        "differing bits up to which fingerprints link",
    ),
    "pad-id": (0, "token that fills up a sequence"),
    "k": (20, "matches per query"),
}


def _unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and validate WARC records; a damaged one gives a row with an error."""
    return read_archives(spark, args.archives, strict=False)


def _pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn unpacked records into pages, giving every revisit the HTML of its response."""
    return extract_pages(spark.read.parquet(args.records))


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the article of every page."""
    return extract_main_text(spark.read.parquet(args.pages))


def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that pass the calibrated quality rules."""
    docs = spark.read.parquet(args.documents)

    def fit() -> DataFrame:
        labels = spark.read.parquet(args.labels)
        signals = compute_signals(
            skip_unlabelled(docs, labels), stratum_col=args.stratum
        )
        return calibrate_cutoffs(signals, labels, Guarantee(args.max_false_rejection))

    cutoffs = _load_or_fit_model(
        spark, args, fit, store.save_cutoffs, store.load_cutoffs
    )
    return (
        apply_cutoffs(compute_signals(docs, stratum_col=args.stratum), cutoffs)
        .filter("kept")
        .select("doc.*")
    )


def _toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add every document's probability of being toxic."""
    docs = spark.read.parquet(args.documents)

    def fit() -> ToxicityModel:
        return fit_toxicity(docs, spark.read.parquet(args.labels))

    return score_toxicity(
        docs,
        _load_or_fit_model(spark, args, fit, store.save_toxicity, store.load_toxicity),
    )


def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add every document's probability of being of good quality."""
    docs = spark.read.parquet(args.documents)

    def fit() -> AdditiveModel:
        return fit_quality(docs, spark.read.parquet(args.labels))

    return score_quality(
        docs,
        _load_or_fit_model(spark, args, fit, store.save_quality, store.load_quality),
    )


def _likelihood(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every document under a language model of the training texts."""

    def fit() -> LanguageModel:
        return fit_language_model(spark.read.parquet(args.training))

    model = _load_or_fit_model(
        spark, args, fit, store.save_language_model, store.load_language_model
    )
    return score_texts(spark.read.parquet(args.documents), model)


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    config = SimHash(max_distance=args.max_distance)
    return drop_near_duplicates(spark.read.parquet(args.documents), config)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode the documents, and pack their tokens into padded training sequences."""
    encoded = Tokenizer(spark, args.tokenizer).encode(
        spark.read.parquet(args.documents)
    )
    return pack_tokens(encoded, pad_id=args.pad_id)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the vectors with the highest inner product for every query."""
    return top_k(
        spark.read.parquet(args.queries), spark.read.parquet(args.vectors), args.k
    )


def _load_or_fit_model(
    spark: SparkSession,
    args: Namespace,
    fit: Callable[[], Model],
    save: Callable[[SparkSession, Model, str], None],
    load: Callable[[SparkSession, str], Model],
) -> Model:
    model = load(spark, args.model) if args.model else fit()
    if args.save_model:
        save(spark, model, args.save_model)
    return model


_COMMANDS = {
    "unpack": (_unpack, ["archives"]),
    "pages": (_pages, ["records"]),
    "extract": (_extract, ["pages"]),
    "filter": (_filter, ["documents", "labels", "stratum", "max-false-rejection"]),
    "toxicity": (_toxicity, ["documents", "labels"]),
    "quality": (_quality, ["documents", "labels"]),
    "likelihood": (_likelihood, ["documents", "training"]),
    "deduplicate": (_deduplicate, ["documents", "max-distance"]),
    "pack": (_pack, ["documents", "tokenizer", "pad-id"]),
    "search": (_search, ["vectors", "queries", "k"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and write its result as Parquet. Return 1 for invalid paths or settings."""
    args = _parser().parse_args(argv)
    spark = build_session(f"lossbook-llm-{args.command}", args.master)
    try:
        # Fail fast: Spark would only detect an existing path on write, after fitting the model.
        for path in filter(None, [args.output, args.save_model]):
            if exists(spark, path):
                raise FileExistsError(f"{path} already exists")
        args.run(spark, args).write.parquet(args.output)
    except (AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m lossbook.llm", description="Prepare a corpus."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save_model=None)
        for option in (*options, "output"):
            if option in ("labels", "training"):
                source_group = subparser.add_mutually_exclusive_group(required=True)
                for source in (option, "model"):
                    source_group.add_argument(f"--{source}", help=_PATHS[source])
                subparser.add_argument(
                    "--save-model", help="new folder to store the model in"
                )
            elif option in _PATHS:
                subparser.add_argument(
                    f"--{option}", required=True, help=_PATHS[option]
                )
            else:
                default, description = _SETTINGS[option]
                help_text = f"{description} (default: {default})"
                subparser.add_argument(
                    f"--{option}", type=type(default), default=default, help=help_text
                )
    return parser
