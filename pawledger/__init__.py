"""pawledger: the data work of a chain of animal clinics as Spark jobs.

Loading and exporting typed tables, cleaning and reshaping them, enforcing
keys and other integrity rules, deriving columns on write, and answering
revenue, workload, payroll and recall questions, all as DataFrame plans.
"""

__version__ = "0.1.0"
