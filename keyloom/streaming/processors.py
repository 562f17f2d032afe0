"""Stateful per-key processors for the streaming jobs.

Spark groups each micro-batch by key and hands a key's rows to the processor
together with the state it kept for that key.  Rows of one key may arrive in
several chunks; they are gathered and sorted by ``seq`` first.  Records are
assumed to arrive in ``seq`` order across micro-batches, so a record whose
``seq`` is not above the last one applied is a repeated delivery and is
skipped; that makes copies harmless without keeping every ``seq`` in state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyloom.session import ship_by_value

ENRICHED_SCHEMA = "seq long, key string, value string, found boolean, profile string"


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").drop_duplicates("seq")


class VoteDeltas(StatefulProcessor):
    """Per user: keep the current colour; emit -1 for the old and +1 for the new colour."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "colour string, seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        votes = _gather(rows, ["seq"])
        colour, last = self.current.get() if self.current.exists() else (None, None)
        user = key[0]
        out = []
        for seq, new in zip(votes["seq"].tolist(), votes["colour"].tolist()) if len(votes) else []:
            if last is not None and seq <= last:
                continue
            last = seq
            if new == colour:
                continue
            if colour is not None:
                out.append((seq, user, colour, 0, -1))
            out.append((seq, user, new, 1, 1))
            colour = new
        if last is not None:
            self.current.update((colour, last))
        if out:
            yield pd.DataFrame(out, columns=["seq", "user", "colour", "step", "delta"])

    def close(self) -> None:
        pass


class ProfileAsOf(StatefulProcessor):
    """Per user: keep the current profile; give each purchase the profile in force.

    Input rows are ``(seq, kind, value)`` with kind 0 for a profile change (a
    null value deletes) and 1 for a purchase.  ``seq`` has the type
    ``position``, any that sorts.
    """

    def __init__(self, position: str = "long") -> None:
        self.position = position

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.profile = handle.getValueState("profile", f"seen boolean, profile string, seq {self.position}")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Start from the profile that a user had before the stream's first record."""
        for value, seq in zip(initialState["value"].tolist(), initialState["seq"].tolist()):
            self.profile.update((True, value, int(seq)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = _gather(rows, ["seq", "kind"])
        seen, profile, last = self.profile.get() if self.profile.exists() else (False, None, None)
        user = key[0]
        out = []
        if len(events):
            for seq, kind, value in zip(events["seq"].tolist(), events["kind"].tolist(), events["value"].tolist()):
                if last is not None and seq <= last:
                    continue
                last = seq
                if kind == 0:
                    seen, profile = True, value
                else:
                    out.append((seq, user, value, (profile is not None) if seen else None, profile))
        if last is not None:
            self.profile.update((seen, profile, last))
        if out:
            yield pd.DataFrame(out, columns=["seq", "key", "value", "found", "profile"])

    def close(self) -> None:
        pass


ship_by_value(sys.modules[__name__])
