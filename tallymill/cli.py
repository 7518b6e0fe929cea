"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import (
    audit,
    changes,
    clustering,
    document_models,
    exports,
    indexes,
    loads,
    search,
    text,
    text_sequence,
)
from tallymill.plans.lookup import run_query
from tallymill.sources.versioned import spent_folders
from tallymill.streaming.inbox import run_stream

COMMANDS: dict[str, Callable] = {
    "word-count": text.run_word_count,
    "inverted-index": text.run_inverted_index,
    "frequency-sort": text.run_frequency_sort,
    "tf-idf": text.run_tf_idf,
    "text-jobs": text_sequence.run_text_jobs,
    "corpus-statistics": indexes.run_corpus_statistics,
    "apply-changes": changes.run_apply_changes,
    "index-segment": indexes.run_index_segment,
    "merge-segments": indexes.run_merge_segments,
    "index-audit": audit.run_index_audit,
    "search-index": search.run_search_index,
    "search": search.run_search,
    "suggest": search.run_suggest,
    "related-documents": search.run_related_documents,
    "document-clusters": document_models.run_document_clusters,
    "latent-factors": document_models.run_latent_factors,
    "topics": document_models.run_topics,
    "nation-balance": exports.run_nation_balance,
    "top-orders": exports.run_top_orders,
    "publish-results": exports.run_publish_results,
    "sql": exports.run_sql,
    "validate": exports.run_validation,
    "load-customers": loads.run_customer_load,
    "load-orders": loads.run_order_load,
    "kmeans": clustering.run_kmeans,
    "initial-centers": clustering.run_initial_centers,
    "stream": run_stream,
    "spent-folders": spent_folders,
    "query": run_query,
}


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter_argument(subparser, parameter)
    return parser


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run one job and print its result. Exit with a non-zero status on failure."""
    arguments = vars(build_parser(commands).parse_args(argv))
    name = arguments.pop("command")
    spark = SparkSession.builder.appName(f"tallymill {name}").getOrCreate()
    try:
        result = commands[name](spark, **arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tallymill {name}: {error}") from error
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
