from assayer.llm import jobs
from tests.support import run_without_library_on_workers


def test_fitted_models_run_without_library_installed_on_executors(tmp_path, data_root):
    model_jobs = (
        jobs.language_model_scores,
        jobs.predicted_languages,
        jobs.whitened_embeddings,
        jobs.nearest_embeddings,
    )
    run_without_library_on_workers(tmp_path, data_root / "sf0.001", *model_jobs)
