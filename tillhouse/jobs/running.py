"""Helpers for running job stages."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class StageFailed(RuntimeError):
    """Raised when a job stage fails. Earlier stages are already published, and the job is safe to rerun."""

    def __init__(self, stage: str):
        super().__init__(f"stage {stage} failed")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a ``StageFailed`` for the named stage."""
    try:
        yield
    except StageFailed:
        raise
    except Exception as error:
        raise StageFailed(name) from error


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` concurrently for a few independent tables, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate the DataFrame by writing it to the no-op sink."""
    df.write.save(format="noop", mode="append")
