"""Connected earning zones and ride-flow importance of grid cells."""

from fleetpulse.operators.network.graphs import *
from fleetpulse.operators.network.public_flows import *
