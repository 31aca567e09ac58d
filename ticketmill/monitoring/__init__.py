"""Job monitoring: run health, reconciliation, lineage, late-arriving data and constraints.

The run reports accept either a single warehouse's log or logs collected from multiple sites.
"""
