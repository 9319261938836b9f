-- Both coverage indicators for every month.
SELECT indicador, periodo, numerador, denominador, valor, definicion FROM monthly_coverage
