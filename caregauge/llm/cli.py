"""Command-line interface for the corpus jobs: ``python -m caregauge.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from caregauge.llm import queries
from caregauge.session import start_session
from caregauge.sources.storage import output_folder, write_table

JOBS = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.simhash_duplicates,
    queries.deduplicated_paragraphs,
    queries.deduplicated_passages,
    queries.document_languages,
    queries.embedding_duplicates,
    queries.embedding_clusters,
    queries.whitened_embeddings,
    queries.whitening_report,
    queries.model_results,
    queries.encoded_documents,
    queries.token_digests,
    queries.packed_sequences,
    queries.training_sequences,
    queries.formatted_chats,
    queries.archived_pages,
    queries.salvaged_records,
)
OPTION_HELP = {
    "vocabulary": "a tokenizers JSON file, instead of the default one in TOKENIZER_DIR",
    "template": "a chat template, instead of the built-in one",
}
FOLDER_HELP = {
    "keep_model": "where to keep the fitted model, for model_results",
    "model": "where a job has kept its model",
}
NUMBER_HELP = {
    "clusters": "number of centroids",
    "dimensions": "length of the embeddings to cluster",
    "rounds": "most times that the centroids are moved",
    "components": "most principal axes to keep",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caregauge.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=summary.splitlines()[0], description=summary
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="what the job reads"
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help=f"gets the subfolder {job.__name__}",
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTION_HELP:
                command.add_argument(
                    f"--{name}", metavar="FILE", help=OPTION_HELP[name]
                )
            elif name in FOLDER_HELP:
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag, required=required, metavar="FOLDER", help=FOLDER_HELP[name]
                )
            elif name in NUMBER_HELP:
                command.add_argument(
                    f"--{name}",
                    type=int,
                    default=parameter.default,
                    help=NUMBER_HELP[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    name = args.job.__name__
    parameters = inspect.signature(args.job).parameters
    spark = start_session(f"caregauge {name}")
    job_kwargs = {
        option: value for option, value in vars(args).items() if option in parameters
    }
    result = write_table(
        args.job(spark, args.data, **job_kwargs),
        output_folder(spark, args.output, name),
    )
    print(f"{name}: {result.count()} rows")
