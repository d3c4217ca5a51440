"""Fault injection helpers that crash a job at a chosen storage operation."""

from contextlib import contextmanager, suppress
from itertools import count
from unittest.mock import patch

from framewell.sources.location import Location


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


@contextmanager
def stopping_after(max_renames):
    """Allow `max_renames` renames, then exit the block with a simulated crash on the next one."""
    rename_counter = count()
    original_move_to = Location.move_to

    def move_or_crash(source, target):
        if next(rename_counter) >= max_renames:
            stop()
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash), suppress(SimulatedCrash):
        yield
        raise AssertionError(f"the job needed no more than {max_renames} renames")
