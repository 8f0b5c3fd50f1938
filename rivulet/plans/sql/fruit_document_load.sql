-- One nested document per fruit row, values as given.
SELECT kind, color, {'weight': weight, 'size': size} AS dimensions FROM fruit_rows
