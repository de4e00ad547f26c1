"""SQL expression builders and numerical helpers.

Most functions here take and return Spark SQL expression strings, for use in ``selectExpr``,
``where`` or ``F.expr``. ``arima`` and ``huber`` fit models with NumPy inside Spark tasks.
"""
