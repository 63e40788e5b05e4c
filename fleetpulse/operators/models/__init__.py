"""Hotspot clustering, a charge model and a next-day demand forecast."""

from fleetpulse.operators.models.backtest import *
from fleetpulse.operators.models.rebalancing import *
from fleetpulse.operators.models.repairs import *
