-- An expression: the comparable form of paperrefnum.
nullif(translate(trim(paperrefnum, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
