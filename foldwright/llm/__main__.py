"""Run one training-data job: ``python -m foldwright.llm <job> <input folder> --output <folder>``."""

from foldwright.__main__ import main
from foldwright.llm import jobs

JOBS = (
    jobs.revisit_resolution,
    jobs.page_texts,
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.secret_report,
    jobs.near_duplicate_classes,
    jobs.nearest_vectors,
    jobs.benchmark_matches,
    jobs.conversation_trie,
    jobs.token_budget_report,
    jobs.source_mix,
    jobs.packing_plan,
    jobs.token_export,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
