"""Activity reports per vehicle, day and rider, and approximate counts."""

from fleetpulse.operators.activity.cycles import *
from fleetpulse.operators.activity.movement import *
from fleetpulse.operators.activity.peaks import *
from fleetpulse.operators.activity.swap_rounds import *
