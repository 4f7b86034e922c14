"""Shared batching logic for the chart and training request queues."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row

from tabulark.session import map_jobs

_PAGE_SIZE = 100

R = TypeVar("R")


def process_by_dataset(
    requests: DataFrame,
    datasets: Mapping[str, DataFrame],
    handler: Callable[[DataFrame | None, list[Row]], list[R]],
) -> Iterator[R]:
    """Call `handler` with each dataset and its requests so they can share scans, and yield the results.

    For an unknown dataset, `handler` receives None. The queue is read one page at a time to bound the size of the
    shared query plans.
    """
    queue = requests.toLocalIterator()
    while page := list(islice(queue, _PAGE_SIZE)):
        requests_by_dataset = defaultdict(list)
        for request in page:
            requests_by_dataset[request.dataset].append(request)
        batches = [
            (datasets.get(name), group) for name, group in requests_by_dataset.items()
        ]
        for results in map_jobs(
            requests.sparkSession, lambda batch: handler(*batch), batches
        ):
            yield from results
