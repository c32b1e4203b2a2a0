"""Test doubles for external systems, pickled by value so that tasks can use them on executors."""

import sys
import uuid
from contextlib import contextmanager
from urllib.parse import parse_qsl, urlsplit

from pyspark import TaskContext, cloudpickle

from barlake.sources.file_tree import FileTree
from barlake.sources.prices import HttpPriceService

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy values for tests; no request is ever sent to this URL.
URL = "https://prices.invalid/bars"
TOKEN = "not-a-real-token"


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


def stop(*_, **__):
    raise InjectedFailure("the job stops here")


class FlakyTree(FileTree):
    """A file tree that fails each task's first attempt right after its first file is committed."""

    @contextmanager
    def replace(self, path):
        with super().replace(path) as sink:
            yield sink
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == 0:
            with super().replace("lost-a-task"):
                pass
            stop()


def make_stub_service(log_dir, handler):
    """Return a stub service backed by ``handler(query)`` and a function listing received queries."""
    log_dir.mkdir()

    def transport(url, headers, timeout):
        assert headers["Authorization"] == f"Token {TOKEN}"
        query = urlsplit(url).query
        (log_dir / uuid.uuid4().hex).write_text(query)
        return handler(dict(parse_qsl(query)))

    def get_recorded_queries():
        return sorted(path.read_text() for path in log_dir.iterdir())

    return (
        HttpPriceService(URL, TOKEN, connections=4, transport=transport),
        get_recorded_queries,
    )
