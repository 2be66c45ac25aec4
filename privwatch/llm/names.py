"""Common names by gender and script, from which surrogates of names are drawn."""

from __future__ import annotations

import hashlib

_RUSSIAN_SURNAMES = (
    "Иванов Смирнов Кузнецов Попов Васильев Петров Соколов Михайлов Новиков Фёдоров Морозов Волков Алексеев Лебедев "
    "Семёнов Егоров Павлов Козлов Степанов Николаев Орлов Андреев Макаров Никитин Захаров"
).split()
#: A name stands in one group only, so that no two names get the same surrogate.
GROUPS = {
    "women": (
        "Alice Amelia Anna Barbara Camille Carla Carmen Caroline Charlotte Chloe Christina Clara Claudia Diana Elena Elizabeth Emily "
        "Emma Eva Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria "
        "Marie Martha Mary Mia Monika Nancy Natalie Nicole Nina Olivia Patricia Petra Rachel Rebecca Sandra Sarah Silvia Sofia Sophie "
        "Susan Teresa Ursula Valentina Victoria"
    ).split(),
    "men": (
        "Adam Alexander Andrew Antonio Benjamin Brian Carlos Charles Christian Christopher Daniel David Diego Edward Eric Felix Francisco "
        "François George Hans Henry Hugo James Javier Jean Johannes John Jonathan José Joseph Juan Jürgen Karl Kevin Klaus Lars Luis Louis "
        "Manuel Mark Matthew Michael Miguel Mohammed Nicolas Oliver Oscar Pablo Paul Peter Philip Pierre Richard Robert Stefan Steven "
        "Thomas Tobias William Wolfgang"
    ).split(),
    "families": (
        "Anderson Bailey Baker Bauer Becker Bennett Bernard Brown Campbell Carter Clark Collins Cooper Davies Davis Díaz Dubois Dupont "
        "Evans Fernández Fischer Fournier García Girard Gómez González Green Hall Harris Hernández Hill Hoffmann Hughes Jackson Johnson "
        "Jones Kelly King Klein Koch Lambert Laurent Lee Lefebvre Lewis López Martínez Meyer Miller Mitchell Moore Moreau Morgan Morris "
        "Müller Murphy Nelson Pérez Phillips Ramírez Richter Roberts Robinson Rodríguez Rousseau Ruiz Sánchez Schäfer Schmidt Schneider "
        "Schulz Schwarz Scott Smith Taylor Thompson Torres Turner Wagner Walker Watson Weber White Williams Wilson Wood Wright Young"
    ).split(),
    "Russian women": "Александра Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Мария Надежда Наталья Ольга Светлана Татьяна Юлия".split(),
    "Russian men": "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай Олег Павел Пётр Роман Сергей Юрий".split(),
    "Russian families, men": _RUSSIAN_SURNAMES,
    "Russian families, women": [f"{name}а" for name in _RUSSIAN_SURNAMES],
}


def next_names(key: str) -> dict[str, str]:
    """Another name of the same group for every listed name, also in capitals.

    The key puts each group in an order; every name gets the one after it, and
    the last gets the first, so none keeps its own and no two share one.
    """
    found = {}
    for names in GROUPS.values():
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        for name, other in zip(order, order[1:] + order[:1], strict=True):
            found |= {name: other, name.upper(): other.upper()}
    return found
