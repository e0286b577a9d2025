"""The command line: `python -m tillhouse.llm JOB --corpus-dir FOLDER [--output FOLDER]`."""

import sys

from tillhouse.cli import main
from tillhouse.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.document_sketches,
        queries.url_verdicts,
        queries.texts_without_boilerplate,
        queries.repeated_passages,
        queries.mix_usage,
        queries.quality_sample,
        queries.quality_verdicts,
        queries.encoded_documents,
        queries.licence_findings,
        queries.near_duplicate_groups,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
