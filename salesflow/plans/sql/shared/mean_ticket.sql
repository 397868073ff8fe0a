-- The mean of valor to the cent, halves away from zero, in whole thousandths.
(sign(sum(valor)) * ((floor(abs(sum(valor)) * 1000)::HUGEINT + 5 * count(valor))
                     // nullif(10 * count(valor), 0)))::DOUBLE / 100
