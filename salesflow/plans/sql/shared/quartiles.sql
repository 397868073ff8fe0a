list_sort(list(valor))[(count(valor) + 3) // 4] AS q1,
list_sort(list(valor))[(3 * count(valor) + 3) // 4] AS q3
