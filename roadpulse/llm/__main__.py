"""CLI entry point for the corpus jobs: ``python -m roadpulse.llm JOB --data FOLDER``."""

from roadpulse.cli import main
from roadpulse.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_predictions,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.simhash_classes,
        jobs.repeated_substrings,
        jobs.benchmark_leaks,
        jobs.secret_scan,
        jobs.token_counts,
        jobs.sentencepiece_ids,
        jobs.nearest_embeddings,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
