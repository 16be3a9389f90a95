"""Obole: PySpark analytics for nightly snapshots of a register of political contributions."""

from obole.plans.register import Register
from obole.roster import Roster
from obole.session import build_session

__all__ = ["Register", "Roster", "build_session"]
