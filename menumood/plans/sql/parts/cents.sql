-- Column "amount", a decimal, rounded half to even to two places.
IF(abs(amount) * 100 % 2 = 0.5, trunc(amount * 100) * 0.01, round(amount, 2))
