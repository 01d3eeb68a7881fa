"""Deterministic hash-based samplers for sampling, splitting and fold assignment.

A row's random value depends only on its key, so it is stable when tasks are retried, files are
reorganised or other rows are added. ``operators.sampling`` and ``sources.csv_files`` generate keys
for rows that have none.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from tablelearn.functions.sql import Sql, literal, quoted

SEED = 42

_HASH_BITS = 53


class Sampler(ABC):
    """Base class for samplers that assign a uniform value in [0, 1) to each row and salt.

    Different salts give independent values. With a shared salt, a 1% sample would fall entirely within a
    70% training split.
    """

    def below(self, salt: str, fraction: float) -> Sql:
        """Return a predicate that selects about ``fraction`` of the rows: those whose random value is below it."""
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"A share of rows must lie between 0 and 1, not {fraction}"
            )
        return "true" if fraction == 1 else self._below(salt, fraction)

    @abstractmethod
    def _below(self, salt: str, fraction: float) -> Sql:
        """Implement ``below`` for a fraction less than 1."""


@dataclass(frozen=True)
class PortableSampler(Sampler):
    """Sampler reproducible in any SQL engine: the top 32 bits of the MD5 of ``<salt>:<key>``, divided by 2**32."""

    key: str

    def _below(self, salt: str, fraction: float) -> Sql:
        # Hex strings sort in numeric order, and comparing them costs half as much as converting them.
        threshold = math.ceil(fraction * 2**32)
        digest = f"md5(concat({literal(f'{salt}:')}, string({quoted(self.key)})))"
        return f"({digest} < '{threshold:08x}')" if threshold < 2**32 else "true"


@dataclass(frozen=True)
class SeededSampler(Sampler):
    """Sampler based on a seeded hash of ``key``. Much cheaper than ``PortableSampler``."""

    key: str
    seed: int = SEED

    def _below(self, salt: str, fraction: float) -> Sql:
        return _hash_below(f"{salt}:{self.seed}", quoted(self.key), fraction)


@dataclass(frozen=True)
class GroupSampler(Sampler):
    """Seeded sampler that gives all rows in a ``group`` the same value. Falls back to ``key`` for null groups."""

    group: str
    key: str
    seed: int = SEED

    def _below(self, salt: str, fraction: float) -> Sql:
        group = quoted(self.group)
        hash_inputs = (
            f"{group} IS NULL, {group}, if({group} IS NULL, {quoted(self.key)}, NULL)"
        )
        return _hash_below(f"{salt}:{self.seed}", hash_inputs, fraction)


def _hash_below(salt: str, hash_inputs: Sql, fraction: float) -> Sql:
    digest = f"shiftrightunsigned(xxhash64({literal(salt)}, {hash_inputs}), {64 - _HASH_BITS})"
    return f"({digest} < {math.ceil(fraction * 2**_HASH_BITS)}L)"
