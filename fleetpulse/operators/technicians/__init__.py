"""Technician scores, workload and scorecards."""

from fleetpulse.operators.technicians.better_cells import *
from fleetpulse.operators.technicians.scores import *
from fleetpulse.operators.technicians.shifts import *
from fleetpulse.operators.technicians.uplift import *
