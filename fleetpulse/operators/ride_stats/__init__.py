"""Ride histograms, price scatter, regression fit and trend band."""

from fleetpulse.operators.ride_stats.stats import *
from fleetpulse.operators.ride_stats.tariffs import *
