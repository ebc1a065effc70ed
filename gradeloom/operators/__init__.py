"""DataFrame operators. They use the column names described in ``gradeloom.conventions``."""
