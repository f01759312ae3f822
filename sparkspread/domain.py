"""Energy-market domain constants. Label matching is case- and whitespace-sensitive."""

ENERGY_TYPES = (
    "Crude Oil",
    "Natural Gas",
    "Gasoline",
    "Heating Oil",
    "Electricity",
    "Renewable",
    "Nuclear",
    "Coal",
)
CRUDE_OIL = "Crude Oil"
ELECTRICITY = "Electricity"
DEFAULT_UNIT = "USD/barrel"
UNKNOWN = "Unknown"
ALL = "All"

# Price providers, as named in the source column of a price record.
MAIN_SOURCE = "EIA"
SUPPLEMENTARY_SOURCE = "AlphaVantage"

# Asset types, their statuses, and the statuses that count as a disruption.
PIPE = "Pipeline"
PIPE_STATUSES = (
    "Operational",
    "Reduced Flow",
    "Shutdown",
    "Planned Maintenance",
    "Force Majeure",
)
PIPE_RUNNING = "Operational"
PIPE_CLOSED = ("Shutdown", "Force Majeure")
PIPE_DISRUPTED = ("Shutdown", "Reduced Flow", "Force Majeure")

REFINERY = "Refinery"
REFINERY_STATUSES = ("Operating", "Maintenance", "Shutdown", "Idle")
REFINERY_RUNNING = "Operating"
REFINERY_DISRUPTED = ("Shutdown", "Maintenance")

# Weekly balance measures: mbd is million barrels per day, mmbl is million barrels.
BALANCE_MEASURES = (
    "production_mbd",
    "consumption_mbd",
    "imports_mbd",
    "exports_mbd",
    "inventory_mmbl",
    "inventory_change_mmbl",
    "spare_capacity_mbd",
    "utilization_pct",
)

# Signal components and their weights in the composite score.
COMPONENT_WEIGHTS = {
    "supply_demand_score": 0.30,
    "price_momentum_score": 0.25,
    "geopolitical_score": 0.25,
    "seasonal_score": 0.20,
}
COMPONENTS = tuple(COMPONENT_WEIGHTS)
SCORES = (*COMPONENTS, "composite_score")
NEUTRAL_SCORE = 50.0

# Ratings from best to worst, mapped to their trading actions.
RATING_ACTIONS = {
    "Strong Buy": "Aggressive Long",
    "Buy": "Accumulate",
    "Hold": "Maintain",
    "Sell": "Reduce",
    "Strong Sell": "Exit / Short",
}
RATINGS = tuple(RATING_ACTIONS)
NEUTRAL_RATING = "Hold"

# Signal statuses: submitted after scoring, analyzed after narrative generation.
SUBMITTED = "submitted"
ANALYZED = "analyzed"

TRADING_DAYS_PER_YEAR = 252
