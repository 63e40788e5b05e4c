"""Grid-cell metrics, rankings and map layers."""

from fleetpulse.operators.cells.adaptive import *
from fleetpulse.operators.cells.metrics import *
