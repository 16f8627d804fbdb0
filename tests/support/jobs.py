"""Run small jobs concurrently, since each one spends most of its time waiting."""

from concurrent.futures import ThreadPoolExecutor

from listinglake.jobs import find_jobs
from tests.support.frames import collect_dicts

JOBS = find_jobs()


def run_selected_jobs(request, spark, data_dir):
    """Run the job of each selected test that uses the calling fixture.

    Returns a dict mapping each job name to a future of its (DataFrame, collected rows).
    """

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, collect_dicts(result_df)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (t.callspec.params["name"] for t in tests)
        }
