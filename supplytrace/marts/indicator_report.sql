-- Each indicator's monthly value with its definition.
SELECT * EXCLUDE (numerador, denominador) FROM monthly_coverage
