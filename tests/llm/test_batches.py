"""Tests for temporarily switching the Arrow memory allocator while a task runs."""

import pyarrow as pa
import pytest

from riskframe.llm.batches import iter_with_memory_release


def get_allocator_name():
    return pa.default_memory_pool().backend_name


def test_uses_system_allocator_then_restores_original():
    original_allocator = get_allocator_name()
    results = iter_with_memory_release(
        pa.record_batch({"allocator": [get_allocator_name()]}) for _ in range(2)
    )
    assert [batch["allocator"][0].as_py() for batch in results] == ["system", "system"]
    assert get_allocator_name() == original_allocator


def test_restores_original_allocator_after_error_or_early_close():
    original_allocator = get_allocator_name()
    with pytest.raises(ZeroDivisionError):
        list(
            iter_with_memory_release(
                pa.record_batch({"share": [1 / divisor]}) for divisor in (1, 0)
            )
        )
    assert get_allocator_name() == original_allocator

    batches = iter_with_memory_release(
        pa.record_batch({"number": [number]}) for number in range(2)
    )
    next(batches)
    batches.close()
    assert get_allocator_name() == original_allocator
