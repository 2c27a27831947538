"""Fault injection helper that simulates a cluster failure after a chosen write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from demandloom.sources.outputs import OutputFolder


@contextmanager
def stopped_after_writing(part_of_path):
    """Inject and expect a failure right after writing a table whose path contains `part_of_path`."""
    original_write = OutputFolder.write

    def write_then_fail(folder, name, *args):
        result = original_write(folder, name, *args)
        if part_of_path in folder.path(name):
            raise RuntimeError("stopped on purpose")
        return result

    with patch.object(OutputFolder, "write", write_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
