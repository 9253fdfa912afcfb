"""marketflow: market time-series analytics as composable Spark DataFrame operators.

The package turns exchange candles and trades into dollar bars, computes
multi-horizon indicators and forward-return labels, trains and applies MLlib
return models, and evaluates trading rules through signal, ledger and
parameter-sweep tables.  Every operator maps DataFrames to DataFrames and works
for any number of symbols, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
