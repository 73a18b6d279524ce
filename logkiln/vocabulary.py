"""Known values of categorical event fields. Other values from producers are not rejected."""

# Options for the dashboard's three filters.
SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL", "UNKNOWN")
SERVICES = (
    "CBS",
    "CSI",
    "auth-service",
    "data-ingestion",
    "analytics-engine",
    "frontend-api",
    "user-management",
    "unknown",
)
EVENT_TYPES = (
    "WINDOWS_LOG",
    "CPU_SPIKE",
    "MEMORY_LEAK",
    "DISK_OVERLOAD",
    "NETWORK_LATENCY",
    "APPLICATION_ERROR",
    "SERVICE_UNAVAILABLE",
    "UNPARSED_LOG",
)

# Classifier output categories, from least to most severe.
NORMAL = "NORMAL"
ANOMALY = "ANOMALY"
CRITICAL_ANOMALY = "CRITICAL_ANOMALY"
CATEGORIES = (NORMAL, ANOMALY, CRITICAL_ANOMALY)
